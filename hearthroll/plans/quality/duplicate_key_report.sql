SELECT house_id, count(*) AS row_count, count(DISTINCT raw.house_id) AS spellings,
       count(DISTINCT (house_id, latitude, longitude, maintenance_year, square, population, region, locality_name,
                       address, full_address, communal_service_id, description)) AS versions,
       versions > 1 AS conflicting
FROM traced WHERE house_id IS NOT NULL GROUP BY house_id HAVING count(*) > 1
