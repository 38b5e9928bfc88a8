-- Each arm of the price experiment against an even share of quotes and against multiplier 1.
WITH arms AS (
    SELECT severity, multiplier, count(*) AS quotes, count(*) FILTER (booked) AS bookings,
           bookings / quotes AS rate, (1 - rate) / nullif(bookings, 0) AS relative_variance,
           sum(count(*)) OVER (PARTITION BY severity) / 5 AS even
    FROM (SELECT DISTINCT * FROM price_quotes) JOIN graded_weather ON weather_date = quoted_at::DATE
    WHERE multiplier IN (0.85, 0.95, 1, 1.05, 1.15)
      AND pulocationid IS NOT NULL AND booked IS NOT NULL AND severity IS NOT NULL
    GROUP BY 1, 2
)
SELECT arm.severity, arm.multiplier, arm.quotes, arm.bookings,
       (arm.quotes - arm.even) / sqrt(arm.even * 0.8) AS imbalance, arm.rate AS booking_rate,
       arm.multiplier * arm.rate / nullif(control.rate, 0) AS revenue_ratio,
       if(arm.multiplier <> 1,
          revenue_ratio * sqrt(arm.relative_variance + control.relative_variance),
          NULL) AS revenue_ratio_error
FROM arms arm LEFT JOIN arms control ON control.severity = arm.severity AND control.multiplier = 1
