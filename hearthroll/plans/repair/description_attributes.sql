SELECT house_id, floors, wall_material, if(renewed BETWEEN 1800 AND 2025, renewed, NULL) AS roof_year
FROM (
    SELECT house_id,
           TRY_CAST(regexp_extract(lower(description), 'этажей: ([0-9]+)', 1) AS INTEGER) AS floors,
           nullif(trim(regexp_extract(lower(description), 'стены:([^.,]*)', 1), ' '), '') AS wall_material,
           TRY_CAST(regexp_extract(lower(description), 'кровля обновлена в ([0-9]{4}) году', 1) AS INTEGER) AS renewed
    FROM houses
)
