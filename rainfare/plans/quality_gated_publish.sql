-- Each month's verdict from its raw rows, and the clean trips of the months that pass.
SELECT judged.*, coalesce(n, 0) AS published_trips, coalesce(money, 0) AS published_revenue
FROM (
    SELECT source_month, count(*) AS row_count,
           (row_count - least(
               count(vendorid), count(tpep_pickup_datetime), count(tpep_dropoff_datetime),
               count(pulocationid), count(*) FILTER (NOT isnan(passenger_count)),
               count(*) FILTER (NOT isnan(trip_distance)), count(*) FILTER (NOT isnan(fare_amount)),
               count(*) FILTER (NOT isnan(total_amount)))) / row_count AS worst_null_rate,
           100 * count(*) FILTER (trip_distance > 0 AND fare_amount > 0 AND NOT isnan(trip_distance)
                                  AND NOT isnan(fare_amount)) / row_count AS valid_pct,
           CASE WHEN valid_pct < 95 THEN 'held_invalid'
                WHEN worst_null_rate >= 0.01 THEN 'held_nulls' ELSE 'published' END AS status
    FROM trips GROUP BY source_month) AS judged
LEFT JOIN (SELECT source_month, count(*) AS n, sum(total_amount) AS money FROM clean GROUP BY ALL)
    AS totals ON totals.source_month = judged.source_month AND status = 'published'
