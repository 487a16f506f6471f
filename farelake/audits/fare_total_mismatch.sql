-- Gaps between the total and the sum of the nine charges, each rounded to cents first.
SELECT
    month,
    vendorid,
    count(*) AS checked_rows,
    count(*) FILTER (gap <> 0) AS mismatched_rows,
    sum(gap)::DOUBLE AS total_abs_gap,
    max(gap)::DOUBLE AS max_abs_gap
FROM (
    SELECT month, vendorid, abs(round(amount, 2) - list_sum(list_transform(
        [fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         congestion_surcharge, airport_fee, cbd_congestion_fee],
        lambda charge: round(coalesce(charge, 0)::VARCHAR::DECIMAL(28, 9), 2)))) AS gap
    FROM checked_trips
    WHERE total_amount IS NOT NULL
)
GROUP BY month, vendorid
