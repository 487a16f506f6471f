-- Monthly sums of each kind of charge per payment type.
SELECT
    month,
    payment_type,
    count(*) AS trip_count,
    round(sum(total_amount), 2)::DOUBLE AS total_revenue,
    round(sum(fare_amount), 2)::DOUBLE AS fares,
    round(sum(tip_amount), 2)::DOUBLE AS tips,
    round(sum(tolls_amount), 2)::DOUBLE AS tolls,
    round(sum(extra + mta_tax + improvement_surcharge + congestion_surcharge + airport_fee
        + cbd_congestion_fee), 2)::DOUBLE AS surcharges,
    tips / nullif(fares, 0) AS tip_rate
FROM (
    SELECT
        month,
        payment_type,
        coalesce(COLUMNS('^(extra|.*_(amount|tax|surcharge|fee))$'), 0)::VARCHAR::DECIMAL(28, 9) AS '\0'
    FROM valid_trips
)
GROUP BY month, payment_type
