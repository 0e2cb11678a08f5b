SELECT region, house_id, locality_name, address, square, 'max' AS extreme
FROM cleaned WHERE region IS NOT NULL AND square IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region ORDER BY square DESC, house_id, locality_name, address) = 1
