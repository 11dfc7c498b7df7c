SELECT * FROM trips_raw WHERE year(pickup_datetime) = 2024
