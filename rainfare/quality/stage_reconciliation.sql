-- Rows, trips and revenue of each stage.
WITH units(stage_name, stage_no, n, money) AS (
    SELECT 'raw', 1, 1, total_amount FROM trips
    UNION ALL SELECT 'deduplicated', 2, 1, total_amount FROM (SELECT DISTINCT * FROM trips)
    UNION ALL SELECT 'cleaned', 3, 1, total_amount FROM clean
    UNION ALL SELECT 'integrated', 4, 1, total_amount FROM facts
    UNION ALL SELECT 'daily', 5, count(*), sum(total_amount) FROM facts
              GROUP BY pickup_date, pickup_borough
    UNION ALL SELECT 'vendor', 6, count(*), sum(total_amount) FROM facts GROUP BY vendorid
    UNION ALL SELECT unnest(['raw', 'deduplicated', 'cleaned', 'integrated', 'daily', 'vendor']),
                     unnest([1, 2, 3, 4, 5, 6]), NULL, NULL
)
SELECT *, coalesce(lag(trip_count) OVER (ORDER BY stage_no) - trip_count, 0) AS trips_lost
FROM (SELECT stage_name, stage_no, count(n) AS row_count, coalesce(sum(n), 0)::BIGINT AS trip_count,
             coalesce(sum(if(isnan(money), 0, money)), 0) AS revenue
      FROM units GROUP BY ALL)
