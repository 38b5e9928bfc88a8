-- Trips, means and revenue per vendor.
SELECT vendorid, count(*) AS total_trips, avg(trip_distance) AS avg_distance,
       avg(fare_amount) AS avg_fare, sum(total_amount) AS total_revenue
FROM clean GROUP BY ALL
