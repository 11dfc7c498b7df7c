WITH moving AS (SELECT * FROM fact WHERE dropoff_datetime > pickup_datetime),
ends AS (
    SELECT pickup_location_id AS location_id, pickup_datetime AS moment, -1 AS cabs FROM moving
    UNION ALL
    SELECT dropoff_location_id, dropoff_datetime, 1 FROM moving
),
hourly AS (
    SELECT location_id, date_trunc('hour', moment) AS hour_start,
           count(*) FILTER (cabs < 0) AS departures, count(*) FILTER (cabs > 0) AS arrivals,
           sum(cabs)::BIGINT AS net_arrivals
    FROM ends
    GROUP BY ALL
)
SELECT *,
       sum(net_arrivals) OVER (
           PARTITION BY location_id, hour_start::DATE ORDER BY hour_start
       )::BIGINT AS day_balance
FROM hourly
