-- Ids with several lookup rows, or with a name that other ids have too.
FROM (
    SELECT
        locationid,
        count(*) AS versions,
        (
            SELECT count(DISTINCT other.locationid)
            FROM silver_lookup AS own
            JOIN silver_lookup AS other ON other.zone = own.zone AND other.locationid <> own.locationid
            WHERE own.locationid = ids.locationid
        ) AS ids_sharing_name,
        (SELECT count(*) FROM valid_trips WHERE ids.locationid IN (pulocationid, dolocationid))
            AS valid_trips
    FROM silver_lookup AS ids
    WHERE locationid IS NOT NULL
    GROUP BY locationid
)
WHERE versions > 1 OR ids_sharing_name > 0
