-- Undated, late and incomplete records per day of receipt.
SELECT received_at::DATE AS received_date, count(DISTINCT record_id) AS record_count,
       count(*) FILTER (column_name = 'tpep_pickup_datetime' AND state <> 'valid') AS undated_count,
       count(*) FILTER (column_name = 'tpep_pickup_datetime' AND state = 'valid'
                        AND try_cast(text AS TIMESTAMP) < received_at - INTERVAL 48 HOUR)
           AS late_count,
       count(DISTINCT record_id) FILTER (
           column_name IN ('trip_distance', 'fare_amount', 'total_amount') AND state = 'missing')
           AS incomplete_count,
       100 * incomplete_count >= record_count AS alert
FROM upload_values GROUP BY 1
