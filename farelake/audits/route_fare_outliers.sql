-- Amounts more than three interquartile ranges outside their route's quartiles.
WITH routes AS (
    SELECT
        pulocationid,
        dolocationid,
        list_sort(list(amount))[(count(*) + 3) // 4] AS low,
        list_sort(list(amount))[(3 * count(*) + 3) // 4] AS high
    FROM valid_trips
    WHERE amount IS NOT NULL
    GROUP BY pulocationid, dolocationid
    HAVING count(*) >= 10
)
SELECT
    raw_trip_id,
    pulocationid,
    dolocationid,
    total_amount,
    low::DOUBLE AS q1,
    high::DOUBLE AS q3,
    CASE
        WHEN round(amount, 2) < 4 * round(low, 2) - 3 * round(high, 2) THEN 'low'
        WHEN round(amount, 2) > 4 * round(high, 2) - 3 * round(low, 2) THEN 'high'
    END AS side
FROM valid_trips
JOIN routes USING (pulocationid, dolocationid)
WHERE side IS NOT NULL
