SELECT count(*) AS total_rows,
       count(*) FILTER (dropoff_datetime > pickup_datetime) AS positive_duration,
       count(*) FILTER (secs >= 60) AS timed,
       count(*) FILTER (trip_distance >= 0.1) AS per_mile,
       count(*) FILTER (fare_amount >= 2.5) AS tips,
       count(*) FILTER (trip_distance >= 0.1 AND trip_distance < 100 AND fare_amount > 0)
           AS borough_price,
       count(*) FILTER (secs >= 60 AND trip_distance > 0) AS speed,
       count(*) FILTER (dropoff_datetime > pickup_datetime AND trip_distance <= 100) AS demand,
       (SELECT count(*) FROM signed) AS signature
FROM trips
