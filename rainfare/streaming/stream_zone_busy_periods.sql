-- Runs of two or more pickups in a zone with no gap over 30 minutes.
WITH gaps AS (
    SELECT pulocationid, tpep_pickup_datetime AS moment, total_amount,
           moment > lag(moment) OVER (PARTITION BY pulocationid ORDER BY moment)
                    + INTERVAL 30 MINUTE AS opens
    FROM clean WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
)
SELECT pulocationid, min(moment) AS first_pickup, max(moment) AS last_pickup,
       count(*) AS trip_count, sum(total_amount) AS revenue
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pulocationid ORDER BY moment) AS run
      FROM gaps)
GROUP BY pulocationid, run HAVING count(*) >= 2
