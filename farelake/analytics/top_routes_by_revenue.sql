-- Each month's ten best named zone pairs.
SELECT
    month,
    (row_number() OVER (
        PARTITION BY month ORDER BY total_revenue DESC, trip_count DESC, pickup_zone, dropoff_zone
    ))::INTEGER AS revenue_rank,
    pickup_zone,
    dropoff_zone,
    trip_count,
    total_revenue,
    total_revenue / nullif(month_revenue, 0) AS revenue_share
FROM (
    SELECT *, sum(total_revenue::DECIMAL(28, 2)) OVER (PARTITION BY month) AS month_revenue
    FROM gold_metrics
)
WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL AND total_revenue IS NOT NULL
QUALIFY revenue_rank <= 10
