-- The weather mart under the dashboard's default filters.
SELECT * FROM mart
WHERE pickup_borough IN ('Velmoor', 'Orrowick') AND avg_precip >= 0.5
  AND pickup_date BETWEEN '2023-02-01' AND '2023-04-30'
