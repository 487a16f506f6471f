-- One lookup record per id.
SELECT DISTINCT ON (raw_lookup_id)
    *,
    'taxi_zone_lookup.csv' AS source_file,
    sha256(concat_ws('||', coalesce(locationid, 'NULL'), coalesce(borough, 'NULL'),
        coalesce(zone, 'NULL'), coalesce(service_zone, 'NULL'), source_file)) AS raw_lookup_id
FROM delivered_zones
ORDER BY locationid NULLS FIRST, borough NULLS FIRST, zone NULLS FIRST, service_zone NULLS FIRST
