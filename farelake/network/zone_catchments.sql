-- Everything that each location reaches over main destinations, in either direction.
WITH RECURSIVE flows AS (
    SELECT pulocationid, dolocationid, count(*) AS trips
    FROM valid_trips
    WHERE pulocationid <> dolocationid
    GROUP BY ALL
),
mains AS (
    SELECT locationid, (
        SELECT first(dolocationid ORDER BY trips DESC, dolocationid)
        FROM flows
        WHERE pulocationid = locationid
    ) AS main_destination
    FROM (SELECT pulocationid AS locationid FROM flows UNION SELECT dolocationid FROM flows)
),
links (here, there) AS (FROM mains UNION SELECT main_destination, locationid FROM mains),
reach (locationid, member) AS (
    SELECT locationid, locationid FROM mains
    UNION
    SELECT locationid, there FROM reach JOIN links ON here = member WHERE there IS NOT NULL
)
SELECT locationid, main_destination, min(member) AS catchment_id, count(*) AS catchment_size
FROM mains
JOIN reach USING (locationid)
GROUP BY locationid, main_destination
