-- Monthly trips and revenue per band of distance.
SELECT
    month,
    CASE
        WHEN trip_distance IS NULL OR isnan(trip_distance) THEN 'unknown'
        WHEN trip_distance = 0 THEN 'zero'
        WHEN trip_distance <= 1 THEN 'to_1'
        WHEN trip_distance <= 2 THEN 'to_2'
        WHEN trip_distance <= 5 THEN 'to_5'
        WHEN trip_distance <= 10 THEN 'to_10'
        WHEN trip_distance <= 20 THEN 'to_20'
        WHEN trip_distance <= 100 THEN 'to_100'
        ELSE 'over_100'
    END AS band,
    count(*) AS trip_count,
    coalesce(round(sum(amount), 2), 0)::DOUBLE AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS trip_share
FROM valid_trips
GROUP BY month, band
