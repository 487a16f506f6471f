-- How each column of the archived layout differs, and the values that would not convert.
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR, NULL::VARCHAR AS airport_fee, NULL::VARCHAR AS cbd_congestion_fee
          FROM archive_trips)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
),
judged AS (
    SELECT
        *,
        regexp_extract(text, '^ *([+-]?[0-9]+) *$', 1) AS digits,
        CASE
            WHEN column_name LIKE 'tpep%' THEN try_strptime(
                regexp_extract(text, '^ *(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) *$', 1),
                '%Y-%m-%d %H:%M:%S') IS NOT NULL
            WHEN column_name IN ('vendorid', 'pulocationid', 'dolocationid')
                THEN try_cast(digits AS INTEGER) IS NOT NULL
            WHEN column_name = 'payment_type' THEN try_cast(digits AS BIGINT) IS NOT NULL
            WHEN column_name IN ('ratecodeid', 'passenger_count')
                THEN try_cast(trunc(text::DOUBLE) AS BIGINT) IS NOT NULL
        END AS converts,
        CASE
            WHEN column_name IN ('airport_fee', 'cbd_congestion_fee') THEN 'missing'
            WHEN column_name = 'dispatch_note' THEN 'extra'
            WHEN converts IS NULL THEN 'same'
            ELSE 'retyped'
        END AS status
    FROM cells
)
SELECT
    source_file,
    column_name,
    status,
    count(text) AS filled,
    count(text) FILTER (status = 'extra' OR NOT converts) AS lost
FROM judged
GROUP BY source_file, column_name, status
