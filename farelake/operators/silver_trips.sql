-- One cleaned row per bronze row.
SELECT
    sha256(array_to_string(list_transform(
        [pickup::VARCHAR, dropoff::VARCHAR, month::VARCHAR, minutes::VARCHAR, distance_text,
         amount_text, pulocationid::VARCHAR, dolocationid::VARCHAR,
         try_cast(payment_type AS INTEGER)::VARCHAR, raw_trip_id],
        lambda text: coalesce(text, 'NULL')), '||')) AS trip_id,
    pickup AS pickup_datetime,
    dropoff AS dropoff_datetime,
    month AS pickup_month,
    minutes AS trip_duration_minutes,
    trip_distance,
    total_amount,
    pulocationid,
    dolocationid,
    try_cast(payment_type AS INTEGER) AS payment_type,
    is_valid AS is_valid_record
FROM checked_trips
