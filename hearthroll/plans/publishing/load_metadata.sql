SELECT *, maintenance_year // 10 * 10 AS decade, 'houses_raw.csv' AS source_filename FROM cleaned WHERE house_id >= 0
