SELECT count(house_id) AS observed, count(house_id) = 0 AS passed
FROM (SELECT house_id FROM cleaned GROUP BY house_id HAVING count(*) > 1)
