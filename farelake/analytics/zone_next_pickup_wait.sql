-- Each dropoff with the next pickup at its location.
SELECT
    locationid,
    dropoff_hour,
    count(*) AS dropoffs,
    count(*) FILTER (wait <= 3600) AS followed,
    avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM (
    SELECT
        ended.dolocationid AS locationid,
        hour(ended.dropoff)::INTEGER AS dropoff_hour,
        (epoch_us(started.pickup) - epoch_us(ended.dropoff)) / 1e6 AS wait
    FROM valid_trips AS ended
    ASOF LEFT JOIN valid_trips AS started
        ON started.pulocationid = ended.dolocationid AND started.pickup > ended.dropoff
    WHERE ended.dolocationid IS NOT NULL
)
GROUP BY locationid, dropoff_hour
