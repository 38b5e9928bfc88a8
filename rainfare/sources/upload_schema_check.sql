-- Valid, missing and invalid values of each declared column, and the batches they affect.
WITH batches AS (
    SELECT column_name, batch_id, count(*) FILTER (state = 'valid') AS good,
           count(*) FILTER (state = 'missing') AS blank, count(*) FILTER (state = 'invalid') AS bad
    FROM upload_values GROUP BY ALL
)
SELECT column_name, coalesce(sum(good), 0)::BIGINT AS valid_count,
       coalesce(sum(blank), 0)::BIGINT AS missing_count,
       coalesce(sum(bad), 0)::BIGINT AS invalid_count,
       count(*) FILTER (good + bad = 0) AS absent_batches,
       count(*) FILTER (bad > 0) AS invalid_batches
FROM unnest(['vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
             'trip_distance', 'pulocationid', 'fare_amount', 'total_amount']) declared(column_name)
LEFT JOIN batches USING (column_name)
GROUP BY ALL
