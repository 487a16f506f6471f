-- Per month: the valid trips, less later copies from other files, less charges that were reversed.
WITH copies AS (
    SELECT *, round(amount, 2) AS price, row_number() OVER (
        PARTITION BY vendorid, pickup, dropoff, passenger_count, trip_distance, ratecodeid,
            store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra,
            mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
            congestion_surcharge, airport_fee, cbd_congestion_fee
    ) > 1 AS resent
    FROM checked_trips
), judged AS (
    SELECT *, NOT resent
        AND count(*) FILTER (is_valid) OVER (ride ORDER BY raw_trip_id)
            <= count(*) FILTER (amount < 0) OVER ride AS reversed
    FROM copies
    WINDOW ride AS (
        PARTITION BY resent, vendorid, pickup, dropoff, pulocationid, dolocationid, abs(amount)
    )
)
SELECT
    month,
    count(*) AS valid_trips,
    coalesce(sum(price), 0)::DOUBLE AS valid_revenue,
    count(*) FILTER (resent) AS resent_trips,
    coalesce(sum(price) FILTER (resent), 0)::DOUBLE AS resent_revenue,
    count(*) FILTER (reversed) AS reversed_trips,
    coalesce(sum(price) FILTER (reversed), 0)::DOUBLE AS reversed_revenue,
    count(*) FILTER (NOT resent AND NOT reversed) AS net_trips,
    coalesce(sum(price) FILTER (NOT resent AND NOT reversed), 0)::DOUBLE AS net_revenue
FROM judged
WHERE is_valid
GROUP BY month
