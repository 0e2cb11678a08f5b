SELECT region, (row_number() OVER (ORDER BY max(square), region))::INTEGER AS position,
       min(square) AS min_square, max(square) AS max_square,
       greatest(min(square), 0.01) AS plot_min, greatest(max(square), 0.01) AS plot_max
FROM cleaned WHERE region IS NOT NULL AND square IS NOT NULL GROUP BY region
