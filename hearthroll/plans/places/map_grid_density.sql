SELECT cells_per_degree, floor(latitude * cells_per_degree)::INTEGER AS cell_y, floor(longitude * cells_per_degree)::INTEGER AS cell_x,
       count(*) AS houses, coalesce(sum(population) FILTER (population > 0), 0)::BIGINT AS residents,
       avg(maintenance_year) AS average_year
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM located) GROUP BY ALL
