WITH fares AS (
    SELECT pickup_location_id, dropoff_location_id, pickup_datetime,
           round(fare_amount * 100)::BIGINT AS fare_cents,
           median(fare_cents) OVER route AS route_median_cents
    FROM fact
    WHERE ratecode = 'Standard rate' AND fare_amount >= 2.5
      AND 0 NOT IN (pickup_location_id, dropoff_location_id)
    WINDOW route AS (PARTITION BY pickup_location_id, dropoff_location_id)
    QUALIFY count(*) OVER route >= 10
)
SELECT *,
       median(abs(fare_cents - route_median_cents))
           OVER (PARTITION BY pickup_location_id, dropoff_location_id) AS route_deviation_cents
FROM fares
QUALIFY abs(fare_cents - route_median_cents) > 5 * greatest(route_deviation_cents, 100)
