SELECT max(pickup_date) AS high_water_mark FROM fact
