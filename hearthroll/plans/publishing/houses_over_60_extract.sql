SELECT house_id, region, locality_name, address, square, maintenance_year FROM cleaned WHERE house_id >= 0 AND square > 60
