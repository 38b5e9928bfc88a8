-- Totals that differ from the sum of their charges, per vendor and payment type.
SELECT vendorid, payment_type, count(*) AS trip_count,
       count(*) FILTER (gap > 0.005) AS over_count, count(*) FILTER (gap < -0.005) AS under_count,
       sum(if(gap > 0.005, gap, 0)) AS over_amount, sum(if(gap < -0.005, -gap, 0)) AS under_amount
FROM (SELECT *, total_amount - list_sum([
          if(isnan(charge), 0, charge) FOR charge IN [fare_amount, extra, transit_tax, tip_amount,
              tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee]]) AS gap
      FROM clean)
GROUP BY ALL
