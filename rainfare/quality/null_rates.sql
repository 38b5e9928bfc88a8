-- The share of null or NaN values in each source column.
WITH counts AS (
    UNPIVOT (SELECT 'trips' AS table_name, count(*) AS row_count,
                    count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan',
                             NULL, COLUMNS(*)))
             FROM trips)
    ON * EXCLUDE (table_name, row_count) INTO NAME column_name VALUE filled
), lookups AS (
    (UNPIVOT (SELECT 'zones' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM zones)
     ON * EXCLUDE (table_name, row_count))
    UNION ALL
    (UNPIVOT (SELECT 'weather_days' AS table_name, count(*) AS row_count, count(COLUMNS(*))
              FROM weather_days)
     ON * EXCLUDE (table_name, row_count))
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count,
       null_count / greatest(row_count, 1) AS null_rate, null_rate < 0.01 AS passed
FROM (SELECT * FROM counts UNION ALL SELECT * FROM lookups)
