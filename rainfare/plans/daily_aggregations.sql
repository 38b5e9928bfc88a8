-- Trips, revenue, means and weather per pickup day and borough.
SELECT pickup_date::TIMESTAMP AS pickup_date, pickup_borough, count(*) AS trip_count,
       avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare,
       sum(total_amount) AS daily_revenue, avg(seconds) / 60 AS avg_duration,
       temp_max AS avg_temp_max, precip AS avg_precip
FROM facts GROUP BY ALL
