SELECT count(*) AS observed, count(*) = 0 AS passed FROM traced WHERE is_empty
