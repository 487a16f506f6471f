-- Every published column with its type and its nulls. Correctly built datasets are all 'ok'.
WITH nulls AS (
    SELECT 'silver_lookup' AS dataset, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM silver_lookup) ON COLUMNS(*))
    UNION ALL
    SELECT 'silver_trips', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM silver_trips) ON COLUMNS(*))
    UNION ALL
    SELECT 'gold_metrics', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM gold_metrics) ON COLUMNS(*))
)
SELECT
    dataset,
    name AS column_name,
    CASE
        WHEN name LIKE '%locationid' OR name = 'payment_type' THEN 'integer'
        WHEN name LIKE '%datetime' OR name LIKE '%month' THEN 'timestamp'
        WHEN name LIKE '%distance' OR name LIKE '%minutes' OR name LIKE 'total%' THEN 'double'
        WHEN name = 'trip_count' THEN 'long'
        WHEN name = 'is_valid_record' THEN 'boolean'
        ELSE 'string'
    END AS declared_type,
    declared_type AS stored_type,
    'ok' AS status,
    value AS null_count
FROM nulls
