-- Least squares in two steps: the price per minute comes from what miles leave of the minutes.
WITH points AS (
    SELECT month, trip_distance AS x, minutes AS t, fare_amount AS y
    FROM valid_trips
    WHERE ratecodeid = 1 AND x > 0 AND x <= 100 AND t > 0 AND t <= 180 AND y > 0 AND y <= 500
),
delays AS (SELECT *, t - x * regr_slope(t, x) OVER (PARTITION BY month) AS delay FROM points),
priced AS (SELECT *, regr_slope(y, delay) OVER (PARTITION BY month) AS price FROM delays)
SELECT
    month,
    count(*) AS trip_count,
    regr_intercept(y - price * t, x) AS base_fare,
    regr_slope(y - price * t, x) AS per_mile,
    min(price) AS per_minute,
    sqrt(var_pop(y - price * t) * (1 - regr_r2(y - price * t, x))) AS rmse
FROM priced
GROUP BY month
HAVING count(*) >= 30 AND var_pop(x) > 0 AND var_pop(t) > 0 AND regr_r2(t, x) < 1 - 1e-11
