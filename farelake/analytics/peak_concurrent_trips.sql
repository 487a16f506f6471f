-- One sweep over all pickups and dropoffs, looking at each midnight as well.
WITH events AS (
    SELECT pickup AS instant, 1 AS step FROM valid_trips
    UNION ALL
    SELECT dropoff, -1 FROM valid_trips
    UNION ALL
    SELECT pickup::DATE::TIMESTAMP, 0 FROM valid_trips
),
levels AS (
    SELECT *, instant::DATE AS pickup_date, sum(step) OVER (ORDER BY instant) AS under_way FROM events
)
SELECT
    pickup_date,
    count(*) FILTER (step = 1) AS trips_started,
    max(under_way)::BIGINT AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
GROUP BY pickup_date
HAVING trips_started > 0
