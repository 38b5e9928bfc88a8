-- Totals and active days for every subset of the four dimensions.
SELECT grouping(pickup_borough, severity, pickup_day_of_week, pickup_hour)::INT AS unused_mask,
       pickup_borough, severity, pickup_day_of_week, pickup_hour, count(*) AS trip_count,
       sum(total_amount) AS revenue, count(DISTINCT pickup_date) AS day_count
FROM facts GROUP BY CUBE (pickup_borough, severity, pickup_day_of_week, pickup_hour)
HAVING count(*) > 0
