-- Each day's revenue relative to the mean LOW day.
SELECT pickup_date, trip_count, revenue, precip, severity,
       revenue / (SELECT nullif(avg(revenue), 0) FROM city_days WHERE severity = 'LOW') - 1
           AS weather_impact_score
FROM city_days
