-- The headline figures.
SELECT (SELECT count(*) FROM trips) AS raw_rows, count(*) AS trip_count,
       100 * count(*) / (SELECT nullif(count(*), 0) FROM trips) AS kept_pct,
       coalesce(sum(total_amount), 0) AS revenue, avg(fare_amount) AS avg_fare,
       (SELECT count(*) FROM city_days WHERE severity = 'HIGH') AS high_days,
       (SELECT 100 * (1 - avg(c.revenue) FILTER (severity = 'HIGH')
                          / nullif(avg(c.revenue) FILTER (severity = 'LOW'), 0))
        FROM city_days c) AS high_loss_pct,
       (SELECT pickup_borough FROM facts WHERE pickup_borough IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS busiest_borough,
       (SELECT pickup_hour FROM facts WHERE pickup_hour IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS busiest_hour
FROM clean
