-- Daily pickups of a zone that lie over three deviations from its 28 days before.
WITH daily AS (
    SELECT pulocationid, pickup_date, count(*) AS n FROM facts
    WHERE pulocationid IS NOT NULL GROUP BY ALL
), histories AS (
    SELECT pulocationid, c.pickup_date, precip, sum(n) AS s, sum(n * n) AS q
    FROM city_days c JOIN daily h ON c.pickup_date - h.pickup_date BETWEEN 1 AND 28
    GROUP BY ALL HAVING count(*) >= 14
)
SELECT pulocationid, pickup_date, coalesce(n, 0) AS trip_count, s / 28 AS history_mean,
       sqrt((28 * q - s * s) / (28 * 27)) AS history_stddev, precip
FROM histories LEFT JOIN daily USING (pulocationid, pickup_date)
WHERE 27 * (28 * trip_count - s) * (28 * trip_count - s) > 9 * 28 * (28 * q - s * s)
