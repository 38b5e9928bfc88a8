-- Trips and revenue per pickup date from the monthly files and from the accepted, valid uploads.
WITH uploads AS (
    SELECT try_cast(max(text) FILTER (column_name = 'tpep_pickup_datetime') AS TIMESTAMP) AS pickup,
           try_cast(max(text) FILTER (column_name = 'trip_distance') AS DOUBLE) AS miles,
           try_cast(max(text) FILTER (column_name = 'fare_amount') AS DOUBLE) AS fare,
           try_cast(max(text) FILTER (column_name = 'total_amount') AS DOUBLE) AS paid
    FROM upload_values WHERE state <> 'missing' GROUP BY record_id HAVING bool_and(state = 'valid')
)
SELECT pickup_date, count(filed) AS filed_trips, coalesce(sum(filed), 0) AS filed_revenue,
       count(uploaded) AS uploaded_trips, coalesce(sum(uploaded), 0) AS uploaded_revenue,
       100 * uploaded_revenue / nullif(filed_revenue + uploaded_revenue, 0) AS uploaded_pct
FROM (SELECT pickup_date, total_amount AS filed, NULL AS uploaded FROM facts
      UNION ALL
      SELECT pickup::DATE, NULL, coalesce(paid, 0) FROM uploads WHERE miles > 0 AND fare > 0)
GROUP BY pickup_date
