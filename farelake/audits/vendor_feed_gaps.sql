-- Each vendor's trips on each busy day of its months, beside its monthly share of that day's trips.
WITH known AS (
    SELECT month, pickup::DATE AS pickup_date, vendorid FROM valid_trips WHERE vendorid IS NOT NULL
), days AS (
    SELECT month, pickup_date, count(*) AS all_vendors FROM known GROUP BY ALL
), vendors AS (
    SELECT month, vendorid, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
    FROM known
    GROUP BY month, vendorid
), sent AS (
    SELECT pickup_date, vendorid, count(*) AS trips FROM known GROUP BY ALL
)
SELECT
    pickup_date,
    vendorid,
    coalesce(trips, 0) AS trip_count,
    share * all_vendors AS expected_trips,
    expected_trips - trip_count > greatest(expected_trips / 2, 4 * sqrt(expected_trips)) AS is_gap
FROM days
JOIN vendors USING (month)
LEFT JOIN sent USING (pickup_date, vendorid)
