-- The lookup after all editions, with each zone's kind of change and its pickups.
WITH merged AS (
    SELECT * FROM (SELECT * FROM zones UNION ALL BY NAME SELECT * FROM zone_lines WHERE well_formed)
    QUALIFY row_number() OVER (PARTITION BY locationid
                               ORDER BY edition_date DESC NULLS LAST, line_id DESC) = 1
)
SELECT m.locationid, m.borough, m.zone_name, m.service_zone,
       CASE WHEN z.locationid IS NULL THEN 'added'
            WHEN z.borough IS DISTINCT FROM m.borough THEN 'moved' ELSE 'kept' END AS change_kind,
       (SELECT count(*) FROM clean WHERE pulocationid = m.locationid) AS trip_count
FROM merged m LEFT JOIN zones z ON z.locationid = m.locationid
