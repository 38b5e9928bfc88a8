-- Each hour's mean daily fares per severity.
SELECT pickup_hour, avg(amount) FILTER (severity = 'LOW') AS low_fares,
       avg(amount) FILTER (severity = 'MEDIUM') AS medium_fares,
       avg(amount) FILTER (severity = 'HIGH') AS high_fares,
       100 * (low_fares - high_fares) / low_fares AS drop_pct
FROM (SELECT pickup_hour, pickup_date, severity, sum(fare_amount) AS amount
      FROM facts WHERE severity IS NOT NULL GROUP BY ALL)
GROUP BY pickup_hour
