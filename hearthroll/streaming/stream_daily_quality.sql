SELECT changed_at::DATE AS day, region, count(*) AS updates,
       count(*) FILTER (withdrawn) AS withdrawals,
       count(*) FILTER (house_id IS NULL OR house_id < 0) AS invalid_ids,
       count(*) FILTER (published_at > changed_at + INTERVAL 24 HOURS) AS late_updates,
       count(*) FILTER (NOT withdrawn AND maintenance_year IS NULL) AS missing_years,
       count(*) FILTER (NOT withdrawn AND square IS NULL) AS missing_squares,
       count(*) FILTER (NOT withdrawn AND (latitude IS NULL OR longitude IS NULL)) AS missing_coordinates
FROM updates WHERE changed_at IS NOT NULL GROUP BY ALL
