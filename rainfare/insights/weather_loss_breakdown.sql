-- Each borough's change in daily revenue from LOW days, split by its cause.
WITH means AS (
    SELECT pickup_borough, severity, count(*) / count(DISTINCT pickup_date) AS trips,
           avg(total_amount) AS paid, avg(fare_amount) AS fare,
           avg(if(NOT isnan(tip_amount), tip_amount, 0)) AS tip
    FROM facts GROUP BY ALL
)
SELECT wet.pickup_borough, wet.severity,
       wet.trips * wet.paid - dry.trips * dry.paid AS revenue_change,
       (wet.trips - dry.trips) * dry.paid AS from_trips,
       wet.trips * (wet.fare - dry.fare) AS from_fares,
       wet.trips * (wet.tip - dry.tip) AS from_tips,
       revenue_change - from_trips - from_fares - from_tips AS from_other_charges
FROM means wet JOIN means dry ON wet.pickup_borough IS NOT DISTINCT FROM dry.pickup_borough
WHERE wet.severity <> 'LOW' AND dry.severity = 'LOW'
