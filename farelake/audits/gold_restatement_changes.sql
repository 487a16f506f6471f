-- Gold now, against gold with the queued trip files in place of any of the same names.
WITH incoming AS (FROM queued_trips WHERE source_file GLOB 'yellow_tripdata_*.parquet'),
restated AS (
    FROM incoming
    UNION
    FROM raw_trips WHERE source_file NOT IN (SELECT source_file FROM incoming)
),
later AS (
    SELECT
        date_trunc('month', tpep_pickup_datetime)::TIMESTAMP AS month,
        origin.zone AS pickup_zone,
        destination.zone AS dropoff_zone,
        count(*) AS trip_count,
        round(sum(total_amount::VARCHAR::DECIMAL(28, 9)), 2)::DOUBLE AS total_revenue,
        (floor(sum(trip_distance::VARCHAR::DECIMAL(28, 9)) * 200)::HUGEINT + count(trip_distance))
            // (2 * nullif(count(trip_distance), 0)) / 100::DOUBLE AS avg_distance
    FROM restated
    LEFT JOIN silver_lookup AS origin ON origin.locationid = pulocationid
    LEFT JOIN silver_lookup AS destination ON destination.locationid = dolocationid
    WHERE tpep_dropoff_datetime >= tpep_pickup_datetime
        AND coalesce(trip_distance, 0) >= 0
        AND coalesce(total_amount, 0) >= 0
    GROUP BY ALL
)
SELECT
    coalesce(earlier.month, later.month) AS month,
    coalesce(earlier.pickup_zone, later.pickup_zone) AS pickup_zone,
    coalesce(earlier.dropoff_zone, later.dropoff_zone) AS dropoff_zone,
    CASE
        WHEN earlier.month IS NULL THEN 'insert'
        WHEN later.month IS NULL THEN 'delete'
        ELSE 'update'
    END AS change,
    earlier.trip_count AS old_trip_count,
    later.trip_count AS new_trip_count,
    earlier.total_revenue AS old_total_revenue,
    later.total_revenue AS new_total_revenue,
    earlier.avg_distance AS old_avg_distance,
    later.avg_distance AS new_avg_distance
FROM gold_metrics AS earlier
FULL JOIN later
    ON later.month = earlier.month
    AND later.pickup_zone IS NOT DISTINCT FROM earlier.pickup_zone
    AND later.dropoff_zone IS NOT DISTINCT FROM earlier.dropoff_zone
WHERE (earlier.trip_count, earlier.total_revenue, earlier.avg_distance)
    IS DISTINCT FROM (later.trip_count, later.total_revenue, later.avg_distance)
