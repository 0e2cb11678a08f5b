SELECT CASE grouping(region, locality_name) WHEN 0 THEN 'locality' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       region, locality_name, count(*) AS houses,
       coalesce(sum(square) FILTER (square > 0), 0) AS total_square,
       coalesce(sum(population) FILTER (population > 0), 0)::BIGINT AS residents,
       sum(square) FILTER (square > 0 AND population > 0)
           / sum(population) FILTER (square > 0 AND population > 0) AS square_per_resident
FROM houses GROUP BY ROLLUP (region, locality_name)
