-- Each borough's daily revenue, its moving average and its change.
SELECT *, avg(revenue) OVER (series ROWS 6 PRECEDING) AS moving_avg,
       round(revenue - lag(revenue) OVER series, 2) AS revenue_change
FROM (SELECT pickup_borough, pickup_date, sum(total_amount) AS revenue
      FROM facts WHERE pickup_date IS NOT NULL GROUP BY ALL)
WINDOW series AS (PARTITION BY pickup_borough ORDER BY pickup_date)
