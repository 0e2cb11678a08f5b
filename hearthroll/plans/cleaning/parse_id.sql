SELECT 'house_id' AS column_name, raw.house_id AS raw_value, house_id AS value
FROM traced
