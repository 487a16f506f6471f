-- Each month of gold against the calendar month before it, and its year so far.
WITH months AS (
    SELECT
        month,
        sum(trip_count)::BIGINT AS trip_count,
        coalesce(sum(total_revenue::DECIMAL(28, 2)), 0) AS revenue
    FROM gold_metrics
    GROUP BY month
)
SELECT
    months.month,
    months.trip_count,
    months.revenue::DOUBLE AS total_revenue,
    previous.revenue::DOUBLE AS previous_revenue,
    total_revenue / nullif(previous_revenue, 0) AS revenue_ratio,
    (sum(months.revenue) OVER (PARTITION BY year(months.month) ORDER BY months.month))::DOUBLE
        AS year_to_date_revenue
FROM months
LEFT JOIN months AS previous ON previous.month = months.month - INTERVAL 1 MONTH
