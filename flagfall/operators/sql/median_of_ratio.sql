SELECT ratecode, median(fare_per_mile) AS median_ratio, count(*) AS trips_count
FROM trips
GROUP BY ALL
