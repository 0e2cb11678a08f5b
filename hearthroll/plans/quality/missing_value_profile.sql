SELECT count(*) AS row_count,
       count(*) - count(maintenance_year) AS missing_years,
       count(*) - count(square) AS missing_squares,
       count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS missing_coordinates
FROM cleaned
