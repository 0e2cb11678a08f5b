WITH columns AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM (SELECT ['house_id', 'latitude', 'longitude', 'maintenance_year', 'square', 'population', 'communal_service_id',
                  'region', 'locality_name', 'address', 'full_address', 'description'] AS names)
), frequencies AS (
    SELECT place, value, count(*) AS n
    FROM (
        SELECT unnest(range(1, 13)) AS place,
               unnest([house_id::VARCHAR, if(latitude = 0, 0, latitude)::VARCHAR, if(longitude = 0, 0, longitude)::VARCHAR, maintenance_year::VARCHAR,
                       if(square = 0, 0, square)::VARCHAR, population::VARCHAR, communal_service_id::VARCHAR,
                       region, locality_name, address, full_address, description]) AS value
        FROM cleaned
    )
    GROUP BY ALL
)
SELECT column_name,
       coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       min(TRY_CAST(value AS DOUBLE)) FILTER (place <= 7) AS min_value,
       max(TRY_CAST(value AS DOUBLE)) FILTER (place <= 7) AS max_value,
       (max(length(value)) FILTER (place > 7))::INTEGER AS max_length
FROM columns LEFT JOIN frequencies USING (place) GROUP BY ALL
