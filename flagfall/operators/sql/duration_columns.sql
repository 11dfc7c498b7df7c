SELECT *,
       (floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime)))::BIGINT AS duration_seconds,
       duration_seconds / 60 AS duration_minutes,
       duration_seconds / 3600 AS duration_hours
FROM fact
