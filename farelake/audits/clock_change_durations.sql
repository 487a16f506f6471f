-- Trips with exactly one end in New York's summer time, by the rule in force since 2007. With the
-- earlier offset for doubtful times, it runs from 03:00 on March's second Sunday to 02:00 on
-- November's first.
WITH seasons AS (
    SELECT *, list_transform([pickup, dropoff], lambda t: (
        t >= make_date(year(t), 3, 14 - dayofweek(make_date(year(t), 3, 14))) + INTERVAL 3 HOUR
        AND t < make_date(year(t), 11, 7 - dayofweek(make_date(year(t), 11, 7))) + INTERVAL 2 HOUR
    )::INTEGER) AS summer
    FROM checked_trips
)
SELECT
    raw_trip_id,
    pickup AS pickup_datetime,
    dropoff AS dropoff_datetime,
    minutes AS wall_minutes,
    (seconds + 3600 * (summer[1] - summer[2])) / 60::DOUBLE AS elapsed_minutes
FROM seasons
WHERE summer[1] <> summer[2]
