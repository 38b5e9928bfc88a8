-- Runs of dates without precipitation between a site's first and last reading.
WITH covered AS (
    SELECT site_id, weather_date FROM weather_entries
    WHERE weather_date IS NOT NULL AND precip IS NOT NULL
),
missing AS (
    SELECT site_id, unnest(range(min(weather_date), max(weather_date), INTERVAL 1 DAY))::DATE AS day
    FROM covered GROUP BY site_id
    EXCEPT SELECT * FROM covered
)
SELECT site_id, min(day) AS first_date, max(day) AS last_date, count(*)::INT AS day_count
FROM (SELECT *, day - row_number() OVER (PARTITION BY site_id ORDER BY day)::INT AS run
      FROM missing)
GROUP BY site_id, run
