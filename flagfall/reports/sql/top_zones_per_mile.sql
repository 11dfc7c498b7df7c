SELECT taxi_type, pickup_zone, median(fare_per_mile) AS median_revenue_per_mile,
       count(*) AS trips_count
FROM trips
WHERE trip_distance >= 0.1
GROUP BY ALL
ORDER BY round(median_revenue_per_mile, 6) DESC, taxi_type, pickup_zone
LIMIT 20
