-- Each file's trips against the month in its name.
SELECT
    source_file,
    named AS file_month,
    count(*) AS bronze_rows,
    count(*) FILTER (month = named) AS in_month,
    count(*) FILTER (month < named) AS before_month,
    count(*) FILTER (month > named) AS after_month,
    count(*) FILTER (month IS NULL OR named IS NULL) AS undated,
    min(pickup) AS first_pickup,
    max(pickup) AS last_pickup
FROM (
    SELECT
        *,
        try_strptime(regexp_extract(source_file, '^yellow_tripdata_(\d{4}-\d\d)', 1), '%Y-%m') AS named
    FROM checked_trips
)
GROUP BY source_file, named
