-- Each vendor's share, rank and growth per month.
WITH monthly AS (
    SELECT date_trunc('month', pickup_date)::DATE AS month_start, vendorid, count(*) AS trip_count,
           sum(total_amount) AS revenue
    FROM facts WHERE pickup_date IS NOT NULL GROUP BY ALL
)
SELECT m.*,
       m.revenue / nullif(sum(m.revenue) OVER (PARTITION BY m.month_start), 0) AS revenue_share,
       rank() OVER (PARTITION BY m.month_start ORDER BY m.trip_count DESC)::INT AS trip_rank,
       100 * (m.trip_count - p.trip_count) / p.trip_count AS trip_growth_pct
FROM monthly m
LEFT JOIN monthly p ON p.vendorid = m.vendorid AND p.month_start = m.month_start - INTERVAL 1 MONTH
