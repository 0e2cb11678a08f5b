WITH undated AS (SELECT * FROM located WHERE maintenance_year IS NULL),
nearest AS (
    SELECT u.house_id, d.house_id AS neighbour_id, d.maintenance_year AS neighbour_year,
           2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(d.latitude - u.latitude) / 2), 2)
               + cos(radians(u.latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - u.longitude) / 2), 2)))) AS distance_m
    FROM undated u JOIN located d ON d.latitude BETWEEN u.latitude - 0.005 AND u.latitude + 0.005
    WHERE d.maintenance_year IS NOT NULL AND distance_m <= 500
    QUALIFY row_number() OVER (PARTITION BY u.house_id ORDER BY distance_m, d.house_id) = 1
)
SELECT house_id, neighbour_id, neighbour_year, distance_m FROM undated LEFT JOIN nearest USING (house_id)
