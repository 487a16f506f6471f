-- Per queued file and measure, the share of its valid trips that lies in other bands than usual.
WITH trips AS (
    SELECT *, date_diff('second', date_trunc('second', tpep_pickup_datetime),
        date_trunc('second', tpep_dropoff_datetime)) / 60 AS minutes
    FROM (SELECT *, source_file AS file FROM queued_trips UNION SELECT *, NULL FROM raw_trips)
    WHERE tpep_dropoff_datetime >= tpep_pickup_datetime
        AND coalesce(trip_distance, 0) >= 0
        AND coalesce(total_amount, 0) >= 0
), readings AS (
    SELECT
        file,
        unnest(['total_amount', 'trip_distance', 'minutes', 'pickup_hour', 'payment_type',
            'vendorid']) AS measure,
        unnest(list_transform([total_amount, trip_distance, minutes], lambda x:
                list_sum(list_transform(range(1, 11), lambda power: (x >= 2 ** power)::INTEGER)))
            || [hour(tpep_pickup_datetime), payment_type, vendorid]) AS band
    FROM trips
), shares AS (
    SELECT *, count(*) AS n, n / sum(n) OVER (PARTITION BY file, measure) AS share
    FROM readings
    GROUP BY file, measure, band
)
SELECT
    own.file AS source_file,
    own.measure,
    sum(own.n)::BIGINT AS trip_count,
    1 - sum(least(own.share, coalesce(usual.share, 0))) AS shifted_share,
    shifted_share > 0.1 + sqrt(count(*) / trip_count) AS has_drifted
FROM shares AS own
LEFT JOIN shares AS usual
    ON usual.file IS NULL AND usual.measure = own.measure AND usual.band IS NOT DISTINCT FROM own.band
WHERE own.file IS NOT NULL
GROUP BY own.file, own.measure
