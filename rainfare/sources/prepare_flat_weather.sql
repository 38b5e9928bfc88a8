-- The weather revisions with their types; unreadable values are null.
SELECT update_id, weather_date, numbers[1] AS temp_max, numbers[2] AS temp_min, numbers[3] AS precip
FROM (
    SELECT update_id,
           CASE WHEN regexp_full_match(date_text, ' *\d{4}-\d\d-\d\d *')
                THEN try_cast(date_text AS DATE) END AS weather_date,
           [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 THEN try_cast(t AS DOUBLE) END FOR t IN [temp_max, temp_min, precip]] AS numbers
    FROM weather_updates)
