-- Totals for the city, each borough, each of its days and each of their hours.
SELECT (3 - bit_count(grouping(pickup_borough, pickup_date, pickup_hour)))::INT AS drill_level,
       pickup_borough, pickup_date, pickup_hour, count(*) AS trip_count,
       sum(total_amount) AS revenue
FROM facts GROUP BY ROLLUP (pickup_borough, pickup_date, pickup_hour) HAVING count(*) > 0
