-- Clean trips with their metrics, borough and weather.
SELECT * EXCLUDE (seconds, pickup_hour, pickup_day_of_week, pickup_date, pickup_borough, temp_max,
                  temp_min, precip, severity),
       seconds / 60 AS trip_duration_minutes, pickup_hour, pickup_day_of_week,
       month(pickup_date)::INT AS pickup_month,
       if(seconds > 0, trip_distance * 3600 / seconds, 0) AS avg_speed_mph,
       fare_amount / trip_distance AS fare_per_mile,
       pickup_borough, pickup_date, temp_max, temp_min, precip
FROM facts
