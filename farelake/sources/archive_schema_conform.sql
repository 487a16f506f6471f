-- Archived rows converted to the current layout, together with the current rows.
FROM raw_trips
UNION ALL BY NAME
SELECT
    try_cast(vendorid AS INTEGER) AS vendorid,
    try_strptime(
        regexp_extract(COLUMNS('tpep_.*'), '^ *(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) *$', 1),
        '%Y-%m-%d %H:%M:%S') AS '\0',
    try_cast(regexp_extract(COLUMNS('..locationid'), '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS '\0',
    try_cast(regexp_extract(payment_type, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS payment_type,
    try_cast(trunc(passenger_count) AS BIGINT) AS passenger_count,
    try_cast(trunc(ratecodeid) AS BIGINT) AS ratecodeid,
    store_and_fwd_flag, trip_distance, total_amount, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, congestion_surcharge, source_file
FROM archive_trips
