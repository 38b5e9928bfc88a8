-- The size of each loaded table and of its export.
SELECT unnest(['daily_aggregations', 'hourly_patterns', 'vendor_performance']) AS table_name,
       unnest([9, 5, 5]) AS column_count, unnest(sizes) AS loaded_rows,
       unnest(sizes) AS exported_rows
FROM (SELECT [count(DISTINCT (pickup_date, pickup_borough)),
              count(DISTINCT (pickup_hour, pickup_day_of_week)),
              count(DISTINCT vendorid)] AS sizes
      FROM facts)
