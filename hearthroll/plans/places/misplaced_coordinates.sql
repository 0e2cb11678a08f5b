WITH centres AS (
    SELECT region, locality_name, quantile_disc(latitude, 0.5) AS north, quantile_disc(longitude, 0.5) AS east
    FROM located GROUP BY ALL HAVING count(*) >= 5
), judged AS (
    -- Each list judges the position as given, then with its coordinates exchanged.
    SELECT house_id, latitude, longitude, [[latitude, longitude], [longitude, latitude]] AS readings,
           [abs(p[1]) <= 90 AND abs(p[2]) <= 180 AND (p[1] <> 0 OR p[2] <> 0) FOR p IN readings] AS is_located,
           [CASE WHEN abs(p[1]) <= 90 AND abs(p[2]) <= 180 THEN
                pow(sin(radians(p[1] - north) / 2), 2) + cos(radians(p[1])) * cos(radians(north)) * pow(sin(radians(p[2] - east) / 2), 2)
                <= pow(sin(100000 / 6371000 / 2), 2) END FOR p IN readings] AS is_near
    FROM houses LEFT JOIN centres USING (region, locality_name) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT house_id, latitude, longitude,
       CASE WHEN latitude = 0 AND longitude = 0 THEN 'zero' WHEN is_located[2] AND is_near[2] THEN 'swapped'
            WHEN NOT is_located[1] THEN 'out_of_range' ELSE 'far' END AS reason
FROM judged WHERE NOT is_located[1] OR NOT is_near[1]
