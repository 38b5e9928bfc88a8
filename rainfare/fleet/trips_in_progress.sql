-- The highest running count of trips under way at each day's pickup instants.
WITH instants AS (
    SELECT moment, count(*) FILTER (step = 1) AS starts,
           sum(sum(step)) OVER (ORDER BY moment)::BIGINT AS under_way
    FROM (SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS moment,
                 unnest([1, -1]) AS step
          FROM clean WHERE tpep_dropoff_datetime > tpep_pickup_datetime)
    GROUP BY moment
)
SELECT moment::DATE AS pickup_date, sum(starts)::BIGINT AS trip_count, max(under_way) AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at, precip
FROM instants LEFT JOIN weather_days ON weather_date = moment::DATE
WHERE starts > 0 GROUP BY ALL
