-- The mart rows that fail each data test.
SELECT unnest(['revenue_not_null', 'revenue_positive', 'revenue_in_trips', 'severity_accepted',
               'date_not_null', 'borough_not_null', 'date_in_weather', 'grain_unique'])
           AS test_name,
       checked_rows, unnest(failures) AS failing_rows, unnest(failures) = 0 AS passed
FROM (
    SELECT count(*) AS checked_rows, [
        count(*) FILTER (total_revenue IS NULL),
        count(*) FILTER (total_revenue <= 0),
        count(*) FILTER (round(total_revenue, 2) NOT IN (SELECT round(total_amount, 2) FROM clean)),
        count(*) FILTER (precipitation_severity NOT IN ('LOW', 'MEDIUM', 'HIGH')),
        count(*) FILTER (pickup_date IS NULL),
        count(*) FILTER (pickup_borough IS NULL),
        count(pickup_date) FILTER (pickup_date NOT IN (SELECT weather_date FROM weather_days)),
        count(*) FILTER (alike > 1)] AS failures
    FROM (SELECT *, count(*) OVER (PARTITION BY pickup_date, pickup_borough) AS alike FROM mart))
