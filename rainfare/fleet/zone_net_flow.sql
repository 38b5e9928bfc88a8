-- Departures and arrivals per zone and hour, and their running balance.
SELECT *, arrivals - departures AS net_flow,
       sum(arrivals - departures) OVER (PARTITION BY locationid ORDER BY hour_of_day)::BIGINT
           AS running_net
FROM (
    SELECT locationid, hour_of_day::INT AS hour_of_day, count(*) FILTER (leaves) AS departures,
           count(*) FILTER (NOT leaves) AS arrivals
    FROM (SELECT unnest([pulocationid, dolocationid]) AS locationid,
                 unnest([pickup_hour, hour(tpep_dropoff_datetime)]) AS hour_of_day,
                 unnest([true, false]) AS leaves
          FROM facts
          WHERE seconds IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL)
    GROUP BY ALL)
