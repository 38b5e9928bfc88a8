-- Each uploaded record with its typed values and its invalid columns.
SELECT record_id, batch_id, good['vendorid']::BIGINT AS vendorid,
       good['tpep_pickup_datetime']::TIMESTAMP AS tpep_pickup_datetime,
       good['tpep_dropoff_datetime']::TIMESTAMP AS tpep_dropoff_datetime,
       good['passenger_count']::DOUBLE AS passenger_count,
       good['trip_distance']::DOUBLE AS trip_distance, good['pulocationid']::BIGINT AS pulocationid,
       good['fare_amount']::DOUBLE AS fare_amount, good['total_amount']::DOUBLE AS total_amount,
       bad_columns, bad_columns IS NULL AS accepted
FROM (
    SELECT record_id, batch_id,
           map_from_entries(list((column_name, if(state = 'valid', text, NULL)))) AS good,
           string_agg(column_name, ',' ORDER BY column_name) FILTER (state = 'invalid')
               AS bad_columns
    FROM upload_values GROUP BY ALL)
