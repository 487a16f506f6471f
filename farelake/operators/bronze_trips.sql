-- The distinct delivered rows with their ids. `number` holds the doubles as the JVM prints them.
WITH printed AS (
    SELECT *, list_transform(
        [trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee],
        lambda x: CASE
            WHEN x = 0 OR (abs(x) >= 0.001 AND abs(x) < 1e7) THEN x::VARCHAR
            ELSE if(x < 0, '-', '')
                || regexp_replace(regexp_replace(
                       trim(regexp_replace(x::VARCHAR, 'e.*|[-.]', '', 'g'), '0'),
                       '^(.)$', '\10'), '^(.)', '\1.')
                || 'E' || floor(log10(abs(x)))::INTEGER
        END) AS number
    FROM delivered_trips
)
SELECT DISTINCT ON (raw_trip_id)
    * EXCLUDE (number),
    number[1] AS distance_text,
    number[8] AS amount_text,
    sha256(array_to_string(list_transform(
        [vendorid::VARCHAR, tpep_pickup_datetime::VARCHAR, tpep_dropoff_datetime::VARCHAR,
         passenger_count::VARCHAR, number[1], ratecodeid::VARCHAR, store_and_fwd_flag,
         pulocationid::VARCHAR, dolocationid::VARCHAR, payment_type::VARCHAR]
        || number[2:] || [source_file],
        lambda text: coalesce(text, 'NULL')), '||')) AS raw_trip_id
FROM printed
