-- Trips of more than 1.25 times their road plus half a mile, by vendor and severity.
SELECT vendorid, severity, count(*) AS trip_count, count(miles) AS checked_trips,
       count(*) FILTER (trip_distance > 1.25 * miles + 0.5) AS detours,
       100 * detours / nullif(checked_trips, 0) AS detour_pct,
       coalesce(sum(fare_amount * (1 - miles / trip_distance))
                FILTER (trip_distance > 1.25 * miles + 0.5), 0) AS detour_fares
FROM facts LEFT JOIN (
    SELECT from_zone, to_zone, min(road_miles) AS miles FROM zone_distances
    WHERE road_miles > 0 AND NOT isnan(road_miles) GROUP BY ALL
) ON from_zone = pulocationid AND to_zone = dolocationid
WHERE severity IS NOT NULL
GROUP BY 1, 2
