SELECT wait_hours,
       count(update_id) FILTER (published_at <= changed_at + to_hours(wait_hours)) AS arrived,
       count(update_id) - arrived AS outstanding,
       arrived / nullif(count(update_id), 0) AS share_arrived
FROM unnest([0, 1, 6, 24, 72, 168, 720, 2160]) AS waits(wait_hours)
LEFT JOIN updates ON house_id >= 0 AND changed_at IS NOT NULL
GROUP BY wait_hours
