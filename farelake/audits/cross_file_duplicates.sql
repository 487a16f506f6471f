-- Pairs of files with trips in common.
WITH trips AS (
    SELECT DISTINCT
        source_file,
        struct_pack(*COLUMNS(* EXCLUDE (source_file))) AS trip,
        total_amount::VARCHAR::DECIMAL(28, 9) AS amount
    FROM raw_trips
),
sized AS (SELECT *, count(*) OVER (PARTITION BY source_file) AS size FROM trips)
SELECT
    a.source_file AS file_a,
    b.source_file AS file_b,
    count(*) AS shared_trips,
    coalesce(round(sum(a.amount), 2), 0)::DOUBLE AS shared_amount,
    count(*) / least(min(a.size), min(b.size)) AS overlap
FROM sized AS a
JOIN sized AS b ON a.trip IS NOT DISTINCT FROM b.trip AND a.source_file < b.source_file
GROUP BY ALL
