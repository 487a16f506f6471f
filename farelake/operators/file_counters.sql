-- The four quality counters of each file.
SELECT
    source_file,
    count(*) AS trip_rows,
    count(*) FILTER (dropoff < pickup) AS invalid_time_records,
    count(*) FILTER (trip_distance < 0 OR total_amount < 0) AS negative_values,
    count(*) FILTER (NOT EXISTS (FROM silver_lookup WHERE locationid = pulocationid))
        AS missing_location_lookup,
    count(*) FILTER (NOT is_valid) AS invalid_records_silver
FROM checked_trips
GROUP BY source_file
