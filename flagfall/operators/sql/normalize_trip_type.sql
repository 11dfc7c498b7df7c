SELECT * REPLACE (printf('%.1f', if(isnan(trip_type), NULL, trip_type)) AS trip_type)
FROM trips_raw
