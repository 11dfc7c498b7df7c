SELECT * FROM fact WHERE trip_distance >= 0.1 AND trip_distance < 100
