SELECT day_of_week, pickup_hour, median(revenue_per_hour) AS median_hourly_rate,
       count(*) AS total_trips
FROM trips
WHERE secs >= 60
GROUP BY ALL
ORDER BY ALL
