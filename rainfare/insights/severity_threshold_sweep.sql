-- Mean revenue of the days at most and above each observed precipitation.
SELECT threshold, count(*) FILTER (NOT is_wet) AS dry_days, count(*) FILTER (is_wet) AS wet_days,
       avg(revenue) FILTER (NOT is_wet) AS dry_revenue, avg(revenue) FILTER (is_wet) AS wet_revenue,
       100 * (1 - wet_revenue / nullif(dry_revenue, 0)) AS loss_pct,
       if(min(revenue) < max(revenue), corr(revenue, is_wet::INT) ** 2, NULL) AS variance_explained
FROM (SELECT threshold, revenue, precip > threshold AS is_wet
      FROM city_days, (SELECT DISTINCT precip AS threshold FROM city_days))
WHERE is_wet IS NOT NULL GROUP BY threshold HAVING wet_days > 0
