SELECT maintenance_year, count(*) AS count, maintenance_year // 10 * 10 AS decade FROM cleaned GROUP BY ALL
