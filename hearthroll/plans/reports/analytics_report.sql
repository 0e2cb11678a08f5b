WITH figures (section, label, value, house_id) AS (
    SELECT 'counts', 'row_count', count(*)::DOUBLE, NULL::BIGINT FROM cleaned
    UNION ALL SELECT 'counts', 'empty_record_count', count(*), NULL FROM traced WHERE is_empty
    UNION ALL SELECT 'numeric_quality', 'missing_years', count(*), NULL FROM cleaned WHERE maintenance_year IS NULL
    UNION ALL SELECT 'numeric_quality', 'missing_squares', count(*), NULL FROM cleaned WHERE square IS NULL
    UNION ALL SELECT 'numeric_quality', 'missing_coordinates', count(*), NULL FROM cleaned WHERE latitude IS NULL OR longitude IS NULL
    UNION ALL SELECT 'year_statistics', 'average_year', avg(maintenance_year), NULL FROM cleaned
    UNION ALL SELECT 'year_statistics', 'median_year', quantile_disc(maintenance_year, 0.5), NULL FROM cleaned
    UNION ALL (SELECT 'top_10_regions', region, count(*), NULL FROM cleaned WHERE region IS NOT NULL
               GROUP BY region ORDER BY count(*) DESC, region LIMIT 10)
    UNION ALL (SELECT 'top_10_cities', locality_name, count(*), NULL FROM cleaned WHERE locality_name IS NOT NULL
               GROUP BY locality_name ORDER BY count(*) DESC, locality_name LIMIT 10)
    UNION ALL (SELECT 'area_max', region, square, house_id FROM cleaned WHERE region IS NOT NULL AND square IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY region ORDER BY square DESC, house_id) = 1)
    UNION ALL (SELECT 'area_min', region, square, house_id FROM cleaned WHERE region IS NOT NULL AND square IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY region ORDER BY square, house_id) = 1)
    UNION ALL SELECT 'buildings_by_decade', (maintenance_year // 10 * 10)::VARCHAR, count(*), NULL FROM cleaned
              WHERE maintenance_year IS NOT NULL GROUP BY 2
)
SELECT * FROM figures
