WITH due AS (
    SELECT region FROM prior_cleaned WHERE house_id >= 0 GROUP BY region
    HAVING (count(*) - count(maintenance_year)) * 10 > count(*) * 3
)
SELECT *, 'houses_prior' AS source_table FROM prior_cleaned ANTI JOIN due USING (region) WHERE house_id >= 0
UNION ALL
SELECT *, 'houses_raw' FROM cleaned SEMI JOIN due USING (region) WHERE house_id >= 0
