-- Per site, the days whose last precipitation reading differs from their first.
WITH days AS (
    SELECT site_id, list(precip ORDER BY fetched_at, doc_id, entry_no) AS mm
    FROM weather_entries WHERE weather_date IS NOT NULL AND precip IS NOT NULL
    GROUP BY site_id, weather_date
)
SELECT site_id, count(*) AS day_count, count(*) FILTER (len(mm) > 1) AS reread_days,
       count(*) FILTER (mm[1] <> mm[-1]) AS revised_days,
       count(*) FILTER ((mm[1] > 0.1) <> (mm[-1] > 0.1) OR (mm[1] > 0.5) <> (mm[-1] > 0.5))
           AS regraded_days,
       max(abs(mm[-1] - mm[1])) AS largest_change
FROM days GROUP BY site_id
