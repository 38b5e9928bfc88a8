-- Every data line of the lookup's editions, with the number of lines that share its id.
SELECT line_id, edition_date, well_formed, locationid, borough, zone_name, service_zone,
       nullif(count(locationid) OVER (PARTITION BY edition_date, locationid), 0) AS id_line_count
FROM zone_lines
