-- Metrics between boroughs, rolled up to a grand total.
WITH boroughs AS (SELECT locationid, min(borough) AS borough FROM silver_lookup GROUP BY locationid)
SELECT
    (3 - grouping(month) - grouping(origin.borough) - grouping(destination.borough))::INTEGER AS level,
    month,
    origin.borough AS pickup_borough,
    destination.borough AS dropoff_borough,
    count(*) AS trip_count,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    avg(trip_distance) AS avg_distance
FROM valid_trips
LEFT JOIN boroughs AS origin ON origin.locationid = pulocationid
LEFT JOIN boroughs AS destination ON destination.locationid = dolocationid
GROUP BY ROLLUP (month, origin.borough, destination.borough)
