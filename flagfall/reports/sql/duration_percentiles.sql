SELECT pickup_borough,
       quantile_cont(secs / 60, 0.5) AS duration_minutes_p50,
       quantile_cont(secs / 60, 0.9) AS duration_minutes_p90,
       quantile_cont(secs / 60, 0.99) AS duration_minutes_p99
FROM trips
WHERE dropoff_datetime > pickup_datetime
GROUP BY ALL
