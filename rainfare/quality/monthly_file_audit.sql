-- Repeats, misplaced rows and uncovered days of each monthly file.
SELECT source_month, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeat_rows,
       count(*) FILTER (months_off < 0) AS late_rows,
       count(*) FILTER (months_off > 0) AS future_rows,
       count(*) FILTER (months_off IS NULL) AS undated_rows,
       day(last_day(source_month))
           - count(DISTINCT tpep_pickup_datetime::DATE) FILTER (months_off = 0) AS missing_days,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM (SELECT *, date_diff('month', source_month, tpep_pickup_datetime::DATE) AS months_off,
             count(*) AS copies
      FROM trips GROUP BY ALL)
GROUP BY source_month
