-- The four counters against their thresholds.
SELECT metric, coalesce(value, 0)::BIGINT AS value, threshold, coalesce(value, 0) < below AS passed
FROM (
    SELECT 'invalid_time_records', sum(invalid_time_records), '< 100', 100 FROM file_counters
    UNION ALL
    SELECT 'negative_values', sum(negative_values), '< 200000', 200000 FROM file_counters
    UNION ALL
    SELECT 'missing_location_lookup', sum(missing_location_lookup), '0', 1 FROM file_counters
    UNION ALL
    SELECT 'invalid_records_silver', sum(invalid_records_silver), '< 200000', 200000 FROM file_counters
) AS counters (metric, value, threshold, below)
