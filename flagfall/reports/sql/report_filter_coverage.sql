WITH outcomes AS (
    SELECT taxi_type, total_amount,
           unnest(['positive_duration', 'timed', 'per_mile', 'tips', 'borough_price', 'speed',
                   'demand', 'signature']) AS filter_name,
           unnest([
               dropoff_datetime > pickup_datetime,
               secs >= 60,
               trip_distance >= 0.1,
               fare_amount >= 2.5,
               trip_distance >= 0.1 AND trip_distance < 100 AND fare_amount > 0,
               secs >= 60 AND trip_distance > 0,
               dropoff_datetime > pickup_datetime AND trip_distance <= 100,
               payment_type IN ('Credit card', 'No charge', 'Dispute', 'Voided trip')
           ]) AS kept
    FROM trips
)
SELECT taxi_type, filter_name, count(*) AS total_trips, count(*) FILTER (kept) AS kept_trips,
       round(fsum(if(kept, total_amount, 0)), 2) AS kept_revenue
FROM outcomes
GROUP BY ALL
