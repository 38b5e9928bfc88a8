-- The n-th reversal of a ride and amount pairs with its n-th charge.
WITH numbered AS (
    SELECT coalesce(vendorid, 0) AS vendor, tpep_pickup_datetime::DATE AS pickup_date, fare_amount,
           (vendor, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
            dolocationid)::VARCHAR AS ride,
           row_number() OVER (PARTITION BY ride, fare_amount) AS nth
    FROM (SELECT DISTINCT * FROM trips)
    WHERE trip_distance > 0 AND NOT isnan(trip_distance + fare_amount)
)
SELECT r.vendor AS vendorid, r.pickup_date, count(*) AS reversal_count,
       count(c.nth) AS matched_count, count(*) - count(c.nth) AS unmatched_count,
       coalesce(sum(c.fare_amount), 0) AS cancelled_fare
FROM numbered r
LEFT JOIN numbered c ON c.ride = r.ride AND c.fare_amount = -r.fare_amount AND c.nth = r.nth
WHERE r.fare_amount < 0
GROUP BY ALL
