-- Values more than three sample deviations from their measure's mean.
SELECT measure_name, vendorid, tpep_pickup_datetime, pulocationid, measure_value,
       (measure_value - avg(measure_value) OVER alike)
           / nullif(stddev_samp(measure_value) OVER alike, 0) AS z_score
FROM (UNPIVOT (SELECT *, seconds / 60 AS trip_duration_minutes FROM facts)
      ON trip_distance, fare_amount, total_amount, trip_duration_minutes
      INTO NAME measure_name VALUE measure_value)
WINDOW alike AS (PARTITION BY measure_name)
QUALIFY abs(z_score) > 3
