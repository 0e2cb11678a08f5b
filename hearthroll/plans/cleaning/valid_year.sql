SELECT 'maintenance_year' AS column_name, raw.maintenance_year AS raw_value, maintenance_year AS value, count(*) AS count
FROM traced GROUP BY ALL
