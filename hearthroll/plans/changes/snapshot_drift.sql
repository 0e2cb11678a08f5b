WITH both_sides AS (
    SELECT region, maintenance_year // 10 AS decade, true AS is_prior FROM prior_cleaned
    UNION ALL SELECT region, maintenance_year // 10, false FROM cleaned
), regions AS (
    SELECT region, count(*) FILTER (is_prior) AS prior_rows, count(*) FILTER (NOT is_prior) AS current_rows,
           count(decade) FILTER (is_prior) AS prior_dated, count(decade) FILTER (NOT is_prior) AS current_dated
    FROM both_sides GROUP BY region
), cells AS (
    SELECT region, count(*) FILTER (is_prior) AS before, count(*) FILTER (NOT is_prior) AS after
    FROM both_sides WHERE decade IS NOT NULL GROUP BY region, decade
)
SELECT r.region, prior_rows, current_rows,
       (prior_rows - prior_dated) / nullif(prior_rows, 0) AS prior_missing_share,
       (current_rows - current_dated) / nullif(current_rows, 0) AS current_missing_share,
       sum(abs(before / nullif(prior_dated, 0) - after / nullif(current_dated, 0))) / 2 AS decade_shift
FROM regions r LEFT JOIN cells c ON r.region IS NOT DISTINCT FROM c.region GROUP BY ALL
