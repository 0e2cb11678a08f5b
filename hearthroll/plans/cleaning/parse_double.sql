SELECT column_name, raw_value, number AS value
FROM numeric_cells WHERE column_name IN ('latitude', 'longitude', 'square')
