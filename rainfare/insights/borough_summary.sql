-- Trips, revenue and means per pickup borough.
SELECT pickup_borough, count(*) AS trip_count, sum(total_amount) AS revenue,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       avg(seconds) / 60 AS avg_duration
FROM facts GROUP BY ALL
