-- Positions in each route's sorted durations.
SELECT
    pulocationid,
    dolocationid,
    count(*) AS trip_count,
    list_sort(list(minutes))[(50 * count(*) + 99) // 100] AS p50_minutes,
    list_sort(list(minutes))[(90 * count(*) + 99) // 100] AS p90_minutes,
    list_sort(list(minutes))[(99 * count(*) + 99) // 100] AS p99_minutes
FROM valid_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
