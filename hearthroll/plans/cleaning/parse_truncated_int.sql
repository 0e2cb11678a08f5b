SELECT 'population' AS column_name, raw.population AS raw_value, population AS value, count(*) AS count
FROM traced GROUP BY ALL
