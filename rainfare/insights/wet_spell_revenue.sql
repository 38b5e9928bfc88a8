-- Runs of consecutive wet dates, with the revenue in and around them.
WITH wet AS (SELECT weather_date AS d, precip FROM weather_days WHERE precip > 0.1),
spells AS (
    SELECT (SELECT max(s.d) FROM wet s WHERE s.d <= wet.d AND s.d - 1 NOT IN (SELECT d FROM wet))
               AS start_date,
           max(d) AS end_date, count(*) AS day_count, sum(wet.precip) AS total_precip,
           coalesce(sum(trip_count), 0)::BIGINT AS trip_count,
           avg(coalesce(revenue, 0)) AS avg_daily_revenue
    FROM wet LEFT JOIN city_days ON pickup_date = d GROUP BY 1
)
SELECT spells.*, coalesce(eve.revenue, 0) AS revenue_before,
       coalesce(morrow.revenue, 0) AS revenue_after
FROM spells
LEFT JOIN city_days eve ON eve.pickup_date = start_date - 1
LEFT JOIN city_days morrow ON morrow.pickup_date = end_date + 1
