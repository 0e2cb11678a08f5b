SELECT count(*) AS observed, count(*) = 0 AS passed FROM cleaned WHERE house_id IS NULL
