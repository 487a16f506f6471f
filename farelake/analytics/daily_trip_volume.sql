-- Every day from the first pickup to the last.
WITH calendar AS (
    SELECT unnest(generate_series(min(pickup)::DATE, max(pickup)::DATE, INTERVAL 1 DAY))::DATE AS pickup_date
    FROM valid_trips
)
SELECT
    pickup_date,
    count(pickup) AS trip_count,
    coalesce(round(sum(amount), 2), 0)::DOUBLE AS revenue,
    sum(count(pickup)) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) / 7 AS trips_7day_mean
FROM calendar
LEFT JOIN valid_trips ON pickup::DATE = pickup_date
GROUP BY pickup_date
