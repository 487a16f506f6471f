-- Each month's valid trips and revenue after every load that added to it.
SELECT
    month,
    processed_at,
    count(*) AS trips_added,
    (sum(count(*)) OVER so_far)::BIGINT AS trip_count,
    coalesce(round(sum(sum(amount)) OVER so_far, 2), 0)::DOUBLE AS revenue,
    trip_count / sum(count(*)) OVER (PARTITION BY month) AS completeness
FROM valid_trips
LEFT JOIN processed_files USING (source_file)
GROUP BY month, processed_at
WINDOW so_far AS (PARTITION BY month ORDER BY processed_at NULLS LAST)
