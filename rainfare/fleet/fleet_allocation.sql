-- 13,000 cabs shared out by largest remainders.
WITH quotas AS (
    SELECT *, 13000 * trip_count // sum(trip_count) OVER slot AS whole,
           13000 * trip_count - whole * sum(trip_count) OVER slot AS remainder
    FROM (SELECT severity, pickup_hour, pulocationid, count(*) AS trip_count FROM facts
          WHERE severity IS NOT NULL AND pulocationid IS NOT NULL GROUP BY ALL)
    WINDOW slot AS (PARTITION BY severity, pickup_hour)
)
SELECT severity, pickup_hour, pulocationid, trip_count,
       (whole + (row_number() OVER (slot ORDER BY remainder DESC, pulocationid)
                 <= 13000 - sum(whole) OVER slot)::INT)::BIGINT AS cab_count
FROM quotas WINDOW slot AS (PARTITION BY severity, pickup_hour)
