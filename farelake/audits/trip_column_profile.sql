-- Counts and range of every column in every file.
WITH cells AS (
    SELECT *, column_name NOT LIKE 'tpep%' AND column_name <> 'store_and_fwd_flag' AS is_numeric
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_trips)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
),
typed AS (SELECT *, CASE WHEN is_numeric THEN text::DOUBLE END AS number FROM cells)
SELECT
    source_file,
    column_name,
    count(*) AS row_count,
    count(*) - count(text) AS null_count,
    count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE text END) AS distinct_count,
    CASE WHEN is_numeric THEN count(*) FILTER (number < 0) END AS negative_count,
    min(number) AS min_value,
    max(number) AS max_value
FROM typed
GROUP BY source_file, column_name, is_numeric
