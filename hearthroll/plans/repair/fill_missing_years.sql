SELECT house_id, coalesce(maintenance_year, stated, of_locality, of_region) AS filled_year,
       CASE WHEN maintenance_year IS NOT NULL THEN 'register' WHEN stated IS NOT NULL THEN 'description'
            WHEN of_locality IS NOT NULL THEN 'locality' WHEN of_region IS NOT NULL THEN 'region' ELSE 'none' END AS year_source
FROM (
    SELECT house_id, maintenance_year,
           TRY_CAST(regexp_extract(lower(description), 'построен в ([0-9]{4}) году', 1) AS INTEGER) AS found,
           if(found BETWEEN 1800 AND 2025, found, NULL) AS stated,
           quantile_disc(if(region || locality_name IS NULL, NULL, maintenance_year), 0.5)
               OVER (PARTITION BY region, locality_name) AS of_locality,
           quantile_disc(if(region IS NULL, NULL, maintenance_year), 0.5) OVER (PARTITION BY region) AS of_region
    FROM houses
)
