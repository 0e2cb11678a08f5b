SELECT (row_number() OVER (ORDER BY square DESC, house_id))::INTEGER AS position,
       house_id, region, locality_name, address, square, maintenance_year
FROM updated_houses WHERE square > 60 QUALIFY position <= 25
