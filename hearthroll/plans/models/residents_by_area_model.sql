WITH lines AS (
    SELECT region, count(*) AS houses, regr_intercept(ln(population), ln(square)) AS intercept,
           regr_slope(ln(population), ln(square)) AS slope, regr_r2(ln(population), ln(square)) AS r_squared
    FROM houses WHERE square > 0 AND population > 0 GROUP BY region
    HAVING count(*) >= 10 AND count(DISTINCT square) > 1 AND count(DISTINCT population) > 1
)
SELECT lines.*, coalesce(sum(exp(intercept + slope * ln(square))) FILTER (population IS NULL), 0) AS estimated_missing_residents
FROM lines JOIN houses USING (region) WHERE square > 0 GROUP BY ALL
