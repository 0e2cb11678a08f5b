SELECT house_id, region,
       (row_number() OVER (PARTITION BY region ORDER BY md5('audit:' || house_id), house_id))::INTEGER AS position,
       full_address, greatest(count(*) OVER (PARTITION BY region) / 50, 1) AS weight
FROM houses QUALIFY position <= 50
