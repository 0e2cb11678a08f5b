SELECT *, CASE WHEN square <= 0 THEN 'not_positive' ELSE 'too_large' END AS reason
FROM (
    SELECT house_id, region, maintenance_year // 10 * 10 AS decade, square,
           quantile_disc(if(square > 0, square, NULL), 0.5) OVER (PARTITION BY region, maintenance_year // 10) AS peer_median
    FROM houses
)
WHERE square <= 0 OR square > peer_median * 50
