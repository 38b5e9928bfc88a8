-- Per month, the revenue of days with over 1 mm and 15% of it.
SELECT date_trunc('month', pickup_date)::DATE AS month_start, sum(revenue) AS revenue,
       count(*) FILTER (precip > 1) AS wet_days, sum(if(precip > 1, revenue, 0)) AS wet_revenue,
       0.15 * wet_revenue AS pricing_opportunity
FROM city_days GROUP BY 1
