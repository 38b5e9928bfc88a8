-- The mart rows whose precipitation the last usable update changes.
WITH winners AS (
    SELECT try_cast(date_text AS DATE) AS revised_date,
           first(try_cast(precip AS DOUBLE) ORDER BY issued_at DESC, update_id DESC) AS mm
    FROM weather_updates
    WHERE regexp_full_match(date_text, ' *\d{4}-\d\d-\d\d *')
      AND regexp_full_match(precip, ' *\d+(\.\d+)? *')
    GROUP BY 1
)
SELECT pickup_date, pickup_borough, total_revenue, avg_precip AS old_precip, mm AS avg_precip,
       precipitation_severity AS old_severity,
       if(mm > 0.1, if(mm > 0.5, 'HIGH', 'MEDIUM'), 'LOW') AS precipitation_severity
FROM mart JOIN winners ON revised_date = pickup_date
WHERE mm IS DISTINCT FROM mart.avg_precip
