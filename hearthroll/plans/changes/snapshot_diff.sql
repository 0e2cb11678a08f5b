SELECT * FROM (
    SELECT house_id,
           CASE WHEN p.house_id IS NULL THEN 'added' WHEN c.house_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
           CASE WHEN change = 'changed' THEN concat_ws(',',
               if(p.latitude IS DISTINCT FROM c.latitude, 'latitude', NULL),
               if(p.longitude IS DISTINCT FROM c.longitude, 'longitude', NULL),
               if(p.maintenance_year IS DISTINCT FROM c.maintenance_year, 'maintenance_year', NULL),
               if(p.square IS DISTINCT FROM c.square, 'square', NULL),
               if(p.population IS DISTINCT FROM c.population, 'population', NULL),
               if(p.region IS DISTINCT FROM c.region, 'region', NULL),
               if(p.locality_name IS DISTINCT FROM c.locality_name, 'locality_name', NULL),
               if(p.address IS DISTINCT FROM c.address, 'address', NULL),
               if(p.full_address IS DISTINCT FROM c.full_address, 'full_address', NULL),
               if(p.communal_service_id IS DISTINCT FROM c.communal_service_id, 'communal_service_id', NULL),
               if(p.description IS DISTINCT FROM c.description, 'description', NULL)) END AS changed_columns,
           p.square AS prior_square, c.square AS current_square
    FROM prior_houses p FULL JOIN houses c USING (house_id)
)
WHERE changed_columns IS DISTINCT FROM ''
