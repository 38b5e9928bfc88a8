-- Trips and revenue per vendor.
SELECT vendorid, count(*) AS total_trips, sum(total_amount) AS total_revenue FROM clean GROUP BY ALL
