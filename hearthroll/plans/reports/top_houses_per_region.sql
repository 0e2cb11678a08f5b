SELECT region, (row_number() OVER (PARTITION BY region ORDER BY square DESC, house_id))::INTEGER AS position,
       house_id, locality_name, address, square, maintenance_year
FROM houses WHERE region IS NOT NULL AND square > 60 QUALIFY position <= 25
