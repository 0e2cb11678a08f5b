SELECT region, locality_name, regexp_replace(lower(address), '[^\p{L}0-9/]', '', 'g') AS address_key,
       count(*) AS houses, min(house_id) AS first_house_id, max(house_id) AS last_house_id,
       count(DISTINCT square) AS distinct_squares
FROM houses WHERE region IS NOT NULL AND locality_name IS NOT NULL AND address_key <> '' GROUP BY ALL HAVING count(*) > 1
