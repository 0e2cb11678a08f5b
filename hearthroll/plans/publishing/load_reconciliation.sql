WITH source AS (SELECT * FROM cleaned WHERE house_id >= 0),
stale AS (SELECT * FROM prior_cleaned WHERE house_id >= 0),
counts (stage, source_rows, target_rows, paired) AS (
    SELECT 'stale', (SELECT count(*) FROM source), (SELECT count(*) FROM stale),
           (SELECT count(*) FROM (SELECT * FROM source INTERSECT ALL SELECT * FROM stale))
    UNION ALL SELECT 'reloaded', count(*), count(*), count(*) FROM source
)
SELECT stage, source_rows, target_rows, source_rows = target_rows AS counts_match,
       source_rows - paired AS only_in_source, target_rows - paired AS only_in_target,
       source_rows = paired AND target_rows = paired AS rows_match
FROM counts
