SELECT communal_service_id, count(*) AS houses, count(DISTINCT region) AS regions,
       coalesce(sum(square) FILTER (square > 0), 0) AS total_square,
       coalesce(sum(population) FILTER (population > 0), 0)::BIGINT AS residents,
       quantile_disc(maintenance_year, 0.5) AS median_year,
       first(region ORDER BY there DESC, region) AS main_region,
       first(nullif(there, 0) / in_region ORDER BY there DESC, region) AS main_region_share
FROM (
    SELECT *, count(region) OVER (PARTITION BY region, communal_service_id) AS there,
           count(*) OVER (PARTITION BY region) AS in_region
    FROM houses
)
WHERE communal_service_id IS NOT NULL GROUP BY communal_service_id
