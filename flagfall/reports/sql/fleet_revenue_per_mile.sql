SELECT taxi_type, median(fare_per_mile) AS median_revenue_per_mile, count(*) AS trips_count
FROM trips
WHERE trip_distance >= 0.1
GROUP BY ALL
