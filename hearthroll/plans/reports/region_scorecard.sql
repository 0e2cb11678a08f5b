SELECT region, count(*) AS row_count, count(DISTINCT locality_name) AS localities,
       count(*) - count(maintenance_year) AS missing_years,
       count(*) - count(square) AS missing_squares,
       count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS missing_coordinates,
       avg(maintenance_year) AS average_year,
       quantile_disc(maintenance_year, 0.5) AS median_year,
       quantile_disc(square, 0.5) AS median_square,
       first(decade ORDER BY in_decade DESC, decade) AS busiest_decade
FROM (
    SELECT *, maintenance_year // 10 * 10 AS decade,
           count(maintenance_year) OVER (PARTITION BY region, maintenance_year // 10) AS in_decade
    FROM cleaned
)
GROUP BY region
