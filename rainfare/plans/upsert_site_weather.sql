-- The winning reading of each site and day.
SELECT site_id, weather_date, temp_max, temp_min, precip, doc_id, fetched_at
FROM weather_entries WHERE weather_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, weather_date
                           ORDER BY fetched_at DESC, doc_id DESC, entry_no DESC) = 1
