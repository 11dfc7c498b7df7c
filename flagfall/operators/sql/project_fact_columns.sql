SELECT * FROM trips_raw
