-- Each trip counts in the four hour-long windows around its pickup.
SELECT window_start, pickup_borough, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS trip_count, sum(total_amount) AS revenue
FROM (SELECT pickup_borough, total_amount,
             time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime)
                 - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM facts WHERE pickup_date IS NOT NULL)
GROUP BY ALL
