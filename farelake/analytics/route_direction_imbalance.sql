-- The two directions of each pair of locations per month.
SELECT
    month,
    least(pulocationid, dolocationid) AS low_id,
    greatest(pulocationid, dolocationid) AS high_id,
    count(*) FILTER (pulocationid < dolocationid) AS trips_low_to_high,
    count(*) FILTER (pulocationid > dolocationid) AS trips_high_to_low,
    abs(trips_low_to_high - trips_high_to_low) / count(*) AS imbalance
FROM valid_trips
WHERE pulocationid <> dolocationid
GROUP BY month, low_id, high_id
