-- Each day against the trend line and the means.
SELECT pickup_date, precip, revenue,
       nullif(regr_intercept(revenue, precip) OVER ()
              + regr_slope(revenue, precip) OVER () * precip, 'NaN') AS fitted_revenue,
       revenue - fitted_revenue AS residual,
       if(round(precip - avg(precip) OVER (), 9) > 0, 'wet_', 'dry_')
           || if(round(revenue - avg(revenue) OVER (), 6) > 0, 'high', 'low') AS quadrant
FROM city_days WHERE precip IS NOT NULL
