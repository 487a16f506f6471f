-- The trips' location ids that the lookup lacks.
SELECT
    role,
    locationid,
    count(*) AS trip_rows,
    count(DISTINCT source_file) AS files,
    min(pickup) AS first_pickup,
    max(pickup) AS last_pickup
FROM (
    SELECT 'pickup' AS role, pulocationid AS locationid, source_file, pickup FROM checked_trips
    UNION ALL
    SELECT 'dropoff', dolocationid, source_file, pickup FROM checked_trips
) AS ends
WHERE NOT EXISTS (FROM silver_lookup WHERE silver_lookup.locationid = ends.locationid)
GROUP BY role, locationid
