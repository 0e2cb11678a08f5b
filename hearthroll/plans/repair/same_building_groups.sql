WITH RECURSIVE addressed AS (
    SELECT house_id, region, locality_name, nullif(regexp_replace(lower(address), '[^\p{L}0-9/]', '', 'g'), '') AS address_key
    FROM houses
), placed AS (
    SELECT house_id, latitude, longitude FROM located QUALIFY count(*) OVER (PARTITION BY latitude, longitude) <= 5
), links (house_id, other_id) AS (
    SELECT a.house_id, b.house_id FROM addressed a JOIN addressed b USING (region, locality_name, address_key)
    UNION SELECT a.house_id, b.house_id FROM placed a JOIN placed b USING (latitude, longitude)
), reached (house_id, origin_id) AS (
    SELECT house_id, house_id FROM houses
    UNION SELECT other_id, origin_id FROM reached JOIN links USING (house_id) WHERE origin_id < other_id
)
SELECT house_id, min(origin_id) AS building_id, count(*) OVER (PARTITION BY min(origin_id)) AS group_size
FROM reached GROUP BY house_id
