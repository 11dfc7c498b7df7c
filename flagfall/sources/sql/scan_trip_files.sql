SELECT * FROM yellow_tripdata UNION ALL BY NAME SELECT * FROM green_tripdata
