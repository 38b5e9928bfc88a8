-- The distinct raw records that lose copies in cleaning.
SELECT * EXCLUDE (copies),
       CASE WHEN if(NOT isnan(trip_distance), trip_distance, 0) <= 0 THEN 'bad_distance'
            WHEN if(NOT isnan(fare_amount), fare_amount, 0) <= 0 THEN 'bad_fare'
            ELSE 'duplicate' END AS reason,
       if(reason = 'duplicate', copies - 1, copies) AS removed_rows
FROM (SELECT *, count(*) AS copies FROM trips GROUP BY ALL)
WHERE removed_rows > 0
