SELECT pickup_hour, pickup_borough, median(speed_mph) AS median_speed_mph, count(*) AS trips_count
FROM trips
WHERE secs >= 60 AND trip_distance > 0
GROUP BY ALL
ORDER BY ALL
