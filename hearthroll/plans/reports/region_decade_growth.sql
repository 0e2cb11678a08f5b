SELECT region, decade::INTEGER AS decade,
       count(*) FILTER (built = decade) AS houses,
       coalesce(sum(square) FILTER (built = decade AND square > 0), 0) AS built_square,
       count(*) FILTER (built <= decade) AS cumulative_houses,
       cumulative_houses / count(*) AS cumulative_share
FROM (
    SELECT region, square, maintenance_year // 10 * 10 AS built, unnest(range(1800, 2030, 10)) AS decade
    FROM houses WHERE region IS NOT NULL AND maintenance_year IS NOT NULL
)
GROUP BY region, decade
