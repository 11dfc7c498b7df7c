SELECT pickup_hour, count(*) AS pickup_count, median(fare_per_mile) AS median_price_per_mile
FROM trips
WHERE trip_distance >= 0.1
GROUP BY ALL
ORDER BY ALL
