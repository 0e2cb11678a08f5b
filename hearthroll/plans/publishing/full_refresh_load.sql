SELECT count(*) FILTER (house_id >= 0) AS stored_rows, count(*) - stored_rows AS rows_without_valid_id,
       min(house_id) FILTER (house_id >= 0) AS first_house_id, max(house_id) FILTER (house_id >= 0) AS last_house_id
FROM cleaned
