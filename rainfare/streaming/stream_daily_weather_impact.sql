-- The weather mart with its trip counts.
SELECT pickup_date::TIMESTAMP AS pickup_date, pickup_borough, count(*) AS trip_count,
       sum(total_amount) AS total_revenue, precip AS avg_precip,
       coalesce(severity, 'LOW') AS precipitation_severity
FROM facts GROUP BY ALL
