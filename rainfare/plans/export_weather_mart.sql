-- The weather mart summarized per severity.
SELECT precipitation_severity, count(*) AS row_count, sum(total_revenue) AS total_revenue,
       min(pickup_date)::DATE AS first_date, max(pickup_date)::DATE AS last_date
FROM mart GROUP BY ALL
