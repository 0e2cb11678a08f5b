SELECT region, (row_number() OVER (ORDER BY count(*) DESC, region))::INTEGER AS position, count(*) AS houses,
       avg(maintenance_year) AS average_year, quantile_disc(maintenance_year, 0.5) AS median_year
FROM updated_houses WHERE region IS NOT NULL GROUP BY region
