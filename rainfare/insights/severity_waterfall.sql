-- Mean daily revenue per severity against that of LOW days.
WITH low AS (SELECT avg(revenue) AS base FROM city_days WHERE severity = 'LOW')
SELECT *, 100 * delta_vs_low / (SELECT nullif(base, 0) FROM low) AS pct_vs_low,
       delta_vs_low * day_count AS total_delta
FROM (SELECT severity, count(*) AS day_count, avg(revenue) AS avg_daily_revenue,
             if(severity = 'LOW', 0, avg(revenue) - (SELECT base FROM low)) AS delta_vs_low
      FROM city_days WHERE severity IS NOT NULL GROUP BY severity)
