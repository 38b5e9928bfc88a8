-- The rows that each delivery's newest reissue keeps, withdraws and adds.
WITH newest AS (
    SELECT * FROM trip_reissues
    QUALIFY revision = max(revision) OVER (PARTITION BY source_month, vendorid)
),
offered AS (SELECT * EXCLUDE revision FROM newest),
fates AS (
    SELECT 'unchanged' AS fate, * FROM (FROM trips INTERSECT ALL FROM offered)
    UNION ALL SELECT 'withdrawn', * FROM (FROM trips EXCEPT ALL FROM offered)
    UNION ALL SELECT 'added', * FROM (FROM offered EXCEPT ALL FROM trips)
)
SELECT source_month, vendorid, revision, count(*) FILTER (fate = 'unchanged') AS unchanged_rows,
       count(*) FILTER (fate = 'withdrawn') AS withdrawn_rows,
       count(*) FILTER (fate = 'added') AS added_rows
FROM fates JOIN (SELECT DISTINCT source_month, vendorid, revision FROM newest)
     USING (source_month, vendorid)
GROUP BY ALL
