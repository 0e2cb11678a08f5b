SELECT house_id, region, locality_name, address, square, maintenance_year FROM cleaned WHERE square > 60
