-- Median speeds between boroughs on LOW and on HIGH days.
SELECT pickup_borough, borough AS dropoff_borough,
       count(*) FILTER (severity = 'LOW') AS low_trips,
       count(*) FILTER (severity = 'HIGH') AS high_trips,
       median(trip_distance * 3600 / seconds) FILTER (severity = 'LOW') AS low_speed_mph,
       median(trip_distance * 3600 / seconds) FILTER (severity = 'HIGH') AS high_speed_mph,
       high_speed_mph / low_speed_mph AS speed_ratio
FROM facts LEFT JOIN zones ON locationid = dolocationid
WHERE seconds > 0 AND severity <> 'MEDIUM'
GROUP BY 1, 2
