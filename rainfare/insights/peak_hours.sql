-- The hours of each weekday ranked by trips.
SELECT *, pickup_day_of_week IN (1, 7) AS is_weekend,
       row_number() OVER (PARTITION BY pickup_day_of_week
                          ORDER BY trip_count DESC, pickup_hour)::INT AS hour_rank
FROM (SELECT pickup_day_of_week, pickup_hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare
      FROM facts WHERE pickup_date IS NOT NULL GROUP BY ALL)
