SELECT house_id, region, locality_name, address, square, maintenance_year
FROM cleaned WHERE region IS NOT NULL AND square IS NOT NULL
