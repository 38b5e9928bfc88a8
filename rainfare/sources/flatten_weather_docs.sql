-- A row per document and list position.
SELECT * EXCLUDE (fetched_at) FROM weather_entries
