-- The raw records that break each rule.
WITH records AS (
    SELECT trip_distance > 0 AND NOT isnan(trip_distance) AS moved,
           fare_amount > 0 AND NOT isnan(fare_amount) AS paid,
           date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) > 0 AS lasted
    FROM trips
)
SELECT unnest(['distance_positive', 'fare_positive', 'duration_positive', 'cleaning_rules',
               'all_rules']) AS rule_name,
       n AS checked_rows, n - unnest(passing) AS failing_rows,
       100 * unnest(passing) / nullif(n, 0) AS valid_pct
FROM (SELECT count(*) AS n,
             [count(*) FILTER (moved), count(*) FILTER (paid), count(*) FILTER (lasted),
              count(*) FILTER (moved AND paid), count(*) FILTER (moved AND paid AND lasted)]
                 AS passing
      FROM records)
