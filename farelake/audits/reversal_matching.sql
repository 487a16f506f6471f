-- The n-th reversal of a ride with its n-th charge.
WITH ranked AS (
    SELECT
        raw_trip_id,
        total_amount,
        (vendorid, pickup, dropoff, pulocationid, dolocationid, abs(total_amount)) AS ride,
        row_number() OVER (PARTITION BY ride, total_amount ORDER BY raw_trip_id) AS position
    FROM checked_trips
)
SELECT reversal.raw_trip_id AS reversal_id, reversal.total_amount, charge.raw_trip_id AS charge_id
FROM (FROM ranked WHERE total_amount < 0) AS reversal
LEFT JOIN (FROM ranked WHERE total_amount > 0) AS charge
    ON charge.ride IS NOT DISTINCT FROM reversal.ride AND charge.position = reversal.position
