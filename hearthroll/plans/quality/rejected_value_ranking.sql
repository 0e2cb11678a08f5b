SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text))::INTEGER AS position,
       text AS raw_value, count(*) AS count
FROM (SELECT column_name, trim(raw_value, ' ') AS text FROM numeric_cells WHERE number IS NULL)
WHERE text <> '' GROUP BY column_name, text QUALIFY position <= 20
