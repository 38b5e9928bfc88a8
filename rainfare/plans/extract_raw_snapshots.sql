-- The size of each raw source.
SELECT 'trips' AS source_name, count(*) AS row_count, 20 AS column_count FROM trips
UNION ALL
SELECT 'zones', count(*), 4 FROM zone_lines
WHERE edition_date = (SELECT max(edition_date) FROM zone_csv_lines)
UNION ALL
SELECT 'weather', count(*), 4 FROM weather_entries
