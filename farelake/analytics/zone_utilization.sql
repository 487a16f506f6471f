-- Every lookup zone in every month with trips.
WITH grid AS (
    SELECT unnest((SELECT list(DISTINCT month) FROM valid_trips)) AS month, locationid, zone
    FROM (SELECT locationid, min(zone) AS zone FROM silver_lookup GROUP BY locationid)
    WHERE locationid IS NOT NULL
),
leaving AS (
    SELECT month, pulocationid AS locationid, count(*) AS trips, count(DISTINCT dolocationid) AS places
    FROM valid_trips
    GROUP BY ALL
),
arriving AS (SELECT month, dolocationid AS locationid, count(*) AS trips FROM valid_trips GROUP BY ALL)
SELECT
    month,
    locationid,
    zone,
    coalesce(leaving.trips, 0) AS pickups,
    coalesce(arriving.trips, 0) AS dropoffs,
    dropoffs - pickups AS net_inflow,
    coalesce(places, 0) AS destinations
FROM grid
LEFT JOIN leaving USING (month, locationid)
LEFT JOIN arriving USING (month, locationid)
