-- Chains grow by one link at a time for as long as any pair improves.
WITH RECURSIVE links AS (
    SELECT pulocationid, dolocationid, list_sort(list(seconds))[(count(*) + 1) // 2] AS cost
    FROM valid_trips
    WHERE seconds > 0 AND pulocationid <> dolocationid
    GROUP BY pulocationid, dolocationid
    HAVING count(*) >= 3
),
best (origin_id, destination_id, travel_seconds, legs) USING KEY (origin_id, destination_id) AS (
    SELECT pulocationid, dolocationid, cost, 1 FROM links
    UNION
    SELECT origin_id, destination_id, chain.seconds, chain.legs
    FROM (
        SELECT
            origin_id,
            dolocationid AS destination_id,
            min({'seconds': travel_seconds + cost, 'legs': legs + 1}) AS chain
        FROM best
        JOIN links ON pulocationid = best.destination_id AND dolocationid <> origin_id
        GROUP BY origin_id, dolocationid
    ) AS longer
    LEFT JOIN recurring.best AS known USING (origin_id, destination_id)
    WHERE known.legs IS NULL OR chain < {'seconds': known.travel_seconds, 'legs': known.legs}
)
FROM best
