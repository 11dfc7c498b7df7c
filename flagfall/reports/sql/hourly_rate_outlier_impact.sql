SELECT day_of_week, pickup_hour, count(*) AS trips_count,
       count(*) FILTER (secs < 60) AS short_trips,
       favg(total_amount / greatest(secs / 3600, 0.01)) AS clamped_mean_rate,
       favg(revenue_per_hour) FILTER (secs >= 60) AS filtered_mean_rate,
       median(revenue_per_hour) FILTER (secs >= 60) AS filtered_median_rate
FROM trips
WHERE secs IS NOT NULL
GROUP BY ALL
