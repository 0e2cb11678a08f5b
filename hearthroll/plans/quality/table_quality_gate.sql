SELECT *, observed = 0 AS passed, max(observed) OVER () = 0 AS gate_passed
FROM (
    SELECT 'empty_records' AS check_name, count(*) AS observed FROM traced WHERE is_empty
    UNION ALL SELECT 'null_ids', count(*) FROM cleaned WHERE house_id IS NULL
    UNION ALL SELECT 'negative_ids', count(*) FROM cleaned WHERE house_id < 0
    UNION ALL SELECT 'duplicate_ids', count(house_id) FROM (SELECT house_id FROM cleaned GROUP BY house_id HAVING count(*) > 1)
)
