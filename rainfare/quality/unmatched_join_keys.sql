-- The keys of clean trips that have no lookup row.
SELECT 'pickup_zone' AS link_name, pulocationid::VARCHAR AS key_text, count(*) AS trip_count,
       sum(total_amount) AS revenue
FROM clean ANTI JOIN zones ON locationid = pulocationid GROUP BY pulocationid
UNION ALL
SELECT 'dropoff_zone', dolocationid::VARCHAR, count(*), sum(total_amount)
FROM clean ANTI JOIN zones ON locationid = dolocationid GROUP BY dolocationid
UNION ALL
SELECT 'weather', pickup_date::VARCHAR, count(*), sum(total_amount)
FROM facts ANTI JOIN weather_days ON weather_date = pickup_date GROUP BY pickup_date
