SELECT *
FROM fact
WHERE dropoff_datetime >= date_trunc('second', pickup_datetime) + INTERVAL 1 MINUTE
