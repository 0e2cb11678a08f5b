SELECT region, (row_number() OVER (PARTITION BY region ORDER BY count DESC, locality_name))::INTEGER AS position,
       locality_name, count, share
FROM (
    SELECT region, locality_name, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
    FROM cleaned GROUP BY region, locality_name
)
WHERE region IS NOT NULL AND locality_name IS NOT NULL QUALIFY position <= 10
