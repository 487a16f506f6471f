-- The distinct lookup records that have an id, typed and trimmed.
SELECT DISTINCT
    try_cast(regexp_extract(locationid, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS locationid,
    trim(borough, ' ') AS borough,
    trim(zone, ' ') AS zone,
    trim(service_zone, ' ') AS service_zone
FROM delivered_zones
WHERE delivered_zones.locationid IS NOT NULL
