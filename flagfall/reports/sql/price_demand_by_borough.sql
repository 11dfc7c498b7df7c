SELECT pickup_borough, pickup_hour, count(*) AS pickup_count,
       median(fare_per_mile) AS median_price_per_mile
FROM trips
WHERE trip_distance >= 0.1 AND trip_distance < 100 AND fare_amount > 0
GROUP BY ALL
ORDER BY ALL
