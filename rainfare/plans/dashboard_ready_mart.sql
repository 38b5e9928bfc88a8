-- The weather mart with wider bands and the gain from pricing.
SELECT pickup_date, pickup_borough, total_revenue, avg_precip,
       if(avg_precip > 1, if(avg_precip > 5, 'HIGH', 'MEDIUM'), 'LOW') AS precipitation_severity,
       0.15 * total_revenue AS estimated_pricing_opportunity
FROM mart
