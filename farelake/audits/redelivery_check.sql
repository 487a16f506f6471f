-- Each queued file against the raw file of its name, as bags of rows.
WITH only_queued AS (FROM queued_trips EXCEPT ALL FROM raw_trips),
only_raw AS (FROM raw_trips EXCEPT ALL FROM queued_trips),
files AS (
    SELECT
        source_file,
        count(*) AS queued_rows,
        (SELECT count(*) FROM raw_trips WHERE source_file = queued.source_file) AS raw_rows,
        (SELECT count(*) FROM only_queued WHERE source_file = queued.source_file) AS rows_only_queued,
        (SELECT count(*) FROM only_raw WHERE source_file = queued.source_file) AS rows_only_raw
    FROM queued_trips AS queued
    GROUP BY source_file
)
SELECT
    source_file,
    CASE
        WHEN raw_rows = 0 THEN 'new'
        WHEN rows_only_queued = 0 AND rows_only_raw = 0 THEN 'identical'
        ELSE 'changed'
    END AS status,
    * EXCLUDE (source_file)
FROM files
