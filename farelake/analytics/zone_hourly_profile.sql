-- Trips and minutes per pickup location, weekday and hour.
SELECT
    pulocationid,
    isodow(pickup)::INTEGER AS weekday,
    hour(pickup)::INTEGER AS pickup_hour,
    count(*) AS trip_count,
    avg(minutes) AS avg_minutes,
    count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS location_share
FROM valid_trips
GROUP BY pulocationid, weekday, pickup_hour
