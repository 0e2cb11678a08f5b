SELECT region, decade, count(*) FILTER (was_here) AS prior_count,
       count(*) FILTER (NOT was_here) AS moved_in, count(*) FILTER (NOT is_here) AS moved_out,
       count(*) FILTER (is_here) AS current_count
FROM (
    SELECT house_id, region, maintenance_year // 10 * 10 AS decade, bool_or(is_prior) AS was_here, bool_or(NOT is_prior) AS is_here
    FROM (SELECT *, true AS is_prior FROM prior_houses UNION ALL SELECT *, false FROM houses) GROUP BY ALL
)
GROUP BY ALL
