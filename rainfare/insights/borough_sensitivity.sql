-- Each borough's mean daily revenue per severity.
SELECT pickup_borough, avg(amount) FILTER (severity = 'LOW') AS low_revenue,
       avg(amount) FILTER (severity = 'MEDIUM') AS medium_revenue,
       avg(amount) FILTER (severity = 'HIGH') AS high_revenue,
       100 * (low_revenue - high_revenue) / nullif(low_revenue, 0) AS drop_pct
FROM (SELECT pickup_borough, pickup_date, severity, sum(total_amount) AS amount
      FROM facts WHERE severity IS NOT NULL GROUP BY ALL)
GROUP BY pickup_borough
