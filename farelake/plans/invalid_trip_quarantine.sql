-- The rows that fail validation, with the first rule broken and how many are.
SELECT raw_trip_id, source_file, faults[1] AS reason, len(faults)::INTEGER AS rules_broken
FROM (
    SELECT *, list_filter([
        CASE WHEN pickup IS NULL THEN 'missing_pickup' END,
        CASE WHEN dropoff IS NULL THEN 'missing_dropoff' END,
        CASE WHEN dropoff < pickup THEN 'dropoff_before_pickup' END,
        CASE WHEN trip_distance < 0 THEN 'negative_distance' END,
        CASE WHEN total_amount < 0 THEN 'negative_amount' END
    ], lambda fault: fault IS NOT NULL) AS faults
    FROM checked_trips
)
WHERE len(faults) > 0
