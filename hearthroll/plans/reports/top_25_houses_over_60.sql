SELECT (row_number() OVER (ORDER BY square DESC, house_id, region, locality_name, address, maintenance_year))::INTEGER AS position,
       house_id, region, locality_name, address, square, maintenance_year
FROM cleaned WHERE house_id >= 0 AND square > 60 QUALIFY position <= 25
