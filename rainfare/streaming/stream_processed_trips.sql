-- The main columns of the processed trips.
SELECT vendorid, tpep_pickup_datetime, pulocationid, trip_distance, fare_amount, total_amount,
       seconds / 60 AS trip_duration_minutes,
       if(seconds > 0, trip_distance * 3600 / seconds, 0) AS avg_speed_mph,
       fare_amount / trip_distance AS fare_per_mile, pickup_borough, precip
FROM facts
