-- Metrics per month and pair of zone names. The mean is rounded in whole numbers.
SELECT
    sha256(concat_ws('||', month::VARCHAR, coalesce(origin.zone, 'NULL'),
        coalesce(destination.zone, 'NULL'))) AS gold_record_id,
    month,
    origin.zone AS pickup_zone,
    destination.zone AS dropoff_zone,
    count(*) AS trip_count,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    (floor(sum(miles) * 200)::HUGEINT + count(miles)) // (2 * nullif(count(miles), 0))
        / 100::DOUBLE AS avg_distance
FROM valid_trips
LEFT JOIN silver_lookup AS origin ON origin.locationid = pulocationid
LEFT JOIN silver_lookup AS destination ON destination.locationid = dolocationid
GROUP BY month, origin.zone, destination.zone
