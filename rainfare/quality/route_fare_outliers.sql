-- Fares more than three robust deviations from their route's median.
WITH centred AS (
    SELECT pulocationid, dolocationid, tpep_pickup_datetime, fare_amount,
           median(fare_amount) OVER route AS median_fare
    FROM clean WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    WINDOW route AS (PARTITION BY pulocationid, dolocationid)
    QUALIFY count(*) OVER route >= 10
)
SELECT * EXCLUDE (spread), (fare_amount - median_fare) / spread AS robust_score
FROM (SELECT *, greatest(1, 1.4826 * median(abs(fare_amount - median_fare))
                            OVER (PARTITION BY pulocationid, dolocationid)) AS spread
      FROM centred)
WHERE round(abs(fare_amount - median_fare), 6) > round(3 * spread, 6)
