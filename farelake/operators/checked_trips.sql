-- Bronze with short names, durations, exact amounts and validity.
SELECT
    *,
    tpep_pickup_datetime AS pickup,
    tpep_dropoff_datetime AS dropoff,
    date_trunc('month', pickup)::TIMESTAMP AS month,
    date_diff('second', date_trunc('second', pickup), date_trunc('second', dropoff)) AS seconds,
    seconds / 60::DOUBLE AS minutes,
    total_amount::VARCHAR::DECIMAL(28, 9) AS amount,
    trip_distance::VARCHAR::DECIMAL(28, 9) AS miles,
    coalesce(dropoff >= pickup, false)
        AND coalesce(trip_distance, 0) >= 0
        AND coalesce(total_amount, 0) >= 0 AS is_valid
FROM bronze_trips
