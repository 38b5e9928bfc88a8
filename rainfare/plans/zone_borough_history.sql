-- The periods in which each zone belonged to one borough, with the trips picked up in them.
WITH versions AS (
    SELECT locationid, edition_date AS valid_from, borough FROM zone_lines WHERE well_formed
    QUALIFY line_id = max(line_id) OVER (PARTITION BY locationid, edition_date)
    UNION ALL SELECT locationid, NULL, borough FROM zones
),
changes AS (
    SELECT * FROM versions WINDOW w AS (PARTITION BY locationid ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR borough IS DISTINCT FROM lag(borough) OVER w
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY locationid ORDER BY valid_from NULLS FIRST) - 1
              AS valid_through
    FROM changes
)
SELECT locationid, valid_from, valid_through, borough, count(pickup_date) AS trip_count,
       coalesce(sum(total_amount), 0) AS revenue
FROM periods LEFT JOIN facts ON pulocationid = locationid
 AND pickup_date BETWEEN coalesce(valid_from, pickup_date) AND coalesce(valid_through, pickup_date)
GROUP BY ALL
