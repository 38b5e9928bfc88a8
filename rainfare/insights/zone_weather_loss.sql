-- Each zone's revenue on HIGH days against its mean on LOW days of the same weekday.
WITH zone_days AS (
    SELECT pulocationid, pickup_date, severity, sum(total_amount) AS amount FROM facts GROUP BY ALL
), calendar AS (
    SELECT dayofweek(pickup_date) AS weekday, count(*) FILTER (severity = 'LOW') AS lows,
           count(*) FILTER (severity = 'HIGH') AS highs
    FROM city_days GROUP BY ALL
)
SELECT pulocationid, sum(if(severity = 'LOW', amount / lows * highs, 0)) AS expected_revenue,
       sum(if(severity = 'HIGH' AND lows > 0, amount, 0)) AS actual_revenue,
       actual_revenue / nullif(expected_revenue, 0) AS kept_ratio
FROM zone_days LEFT JOIN calendar ON weekday = dayofweek(pickup_date)
WHERE pulocationid IS NOT NULL GROUP BY pulocationid
