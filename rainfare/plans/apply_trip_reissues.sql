-- Clean trips and revenue of each delivery before and after its newest reissue.
WITH versions AS (
    SELECT source_month, vendorid, revision, count(*) FILTER (is_clean) AS n,
           coalesce(sum(total_amount) FILTER (is_clean AND NOT isnan(total_amount)), 0) AS money
    FROM (SELECT *, least(trip_distance, fare_amount) > 0
                    AND NOT isnan(trip_distance + fare_amount) AS is_clean
          FROM (SELECT *, NULL::INT AS revision FROM trips UNION SELECT * FROM trip_reissues))
    GROUP BY ALL
)
SELECT source_month, vendorid, max(revision) AS revision,
       coalesce(max(n) FILTER (revision IS NULL), 0) AS trips_before,
       coalesce(max(money) FILTER (revision IS NULL), 0) AS revenue_before,
       first(n ORDER BY revision DESC NULLS LAST) AS trips_after,
       first(money ORDER BY revision DESC NULLS LAST) AS revenue_after
FROM versions GROUP BY source_month, vendorid
