-- Correlation and least-squares line of daily revenue on each weather measure.
SELECT variable_name, count(x) AS day_count, nullif(corr(revenue, x), 'NaN') AS correlation,
       nullif(regr_slope(revenue, x), 'NaN') AS slope,
       nullif(regr_intercept(revenue, x), 'NaN') AS intercept,
       correlation * correlation AS r_squared
FROM unnest(['precip', 'temp_max', 'temp_min']) variables(variable_name)
LEFT JOIN (UNPIVOT city_days ON precip, temp_max, temp_min INTO NAME variable_name VALUE x)
    USING (variable_name)
GROUP BY variable_name
