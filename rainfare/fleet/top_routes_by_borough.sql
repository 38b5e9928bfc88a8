-- The ten routes with most trips from each borough.
SELECT pickup_borough,
       row_number() OVER (PARTITION BY pickup_borough
                          ORDER BY trip_count DESC, pulocationid, dolocationid)::INT AS route_rank,
       pulocationid, dolocationid, a.zone_name AS pickup_zone, b.zone_name AS dropoff_zone,
       trip_count, revenue
FROM (SELECT pickup_borough, pulocationid, dolocationid, count(*) AS trip_count,
             sum(total_amount) AS revenue
      FROM facts WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL)
LEFT JOIN zones a ON a.locationid = pulocationid
LEFT JOIN zones b ON b.locationid = dolocationid
QUALIFY route_rank <= 10
