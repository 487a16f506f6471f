-- The valid trips and the revenue that each file contributes to each month.
SELECT
    month,
    source_file,
    count(*) AS trip_count,
    coalesce(round(sum(amount), 2), 0)::DOUBLE AS revenue,
    trip_count / sum(trip_count) OVER (PARTITION BY month) AS trip_share
FROM valid_trips
GROUP BY month, source_file
