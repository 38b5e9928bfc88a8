-- Mean daily revenue per five-degree band and severity, against the LOW days of that band.
WITH cells AS (
    SELECT (5 * floor(temp_max / 5))::BIGINT AS temp_from, severity, count(*) AS day_count,
           avg(revenue) AS avg_daily_revenue
    FROM city_days WHERE temp_max IS NOT NULL AND severity IS NOT NULL GROUP BY ALL
)
SELECT cells.*, cells.avg_daily_revenue - low.avg_daily_revenue AS delta_vs_low,
       100 * delta_vs_low / nullif(low.avg_daily_revenue, 0) AS pct_vs_low,
       delta_vs_low * cells.day_count AS total_delta
FROM cells LEFT JOIN cells low ON low.temp_from = cells.temp_from AND low.severity = 'LOW'
