-- The multiplier, from 1 to 1.15, that brings wet-day fares up to dry-day fares.
WITH per_day AS (
    SELECT pickup_borough, pickup_hour, severity,
           sum(fare_amount) / (SELECT count(*) FROM city_days c WHERE c.severity = facts.severity)
               AS fares
    FROM facts WHERE severity IS NOT NULL GROUP BY pickup_borough, pickup_hour, severity
)
SELECT w.pickup_borough, w.pickup_hour, w.severity, w.fares AS wet_fares,
       coalesce(d.fares, 0) AS dry_fares,
       least(greatest(dry_fares / wet_fares, 1), 1.15) AS multiplier,
       wet_fares * multiplier AS priced_fares
FROM per_day w
LEFT JOIN per_day d ON d.severity = 'LOW' AND d.pickup_hour = w.pickup_hour
                   AND d.pickup_borough IS NOT DISTINCT FROM w.pickup_borough
WHERE w.severity <> 'LOW'
