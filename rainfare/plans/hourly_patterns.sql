-- Trips and fares per pickup hour and weekday.
SELECT pickup_hour, pickup_day_of_week, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
       stddev_samp(fare_amount) AS fare_stddev
FROM facts GROUP BY ALL
