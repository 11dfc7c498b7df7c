SELECT * FROM fact WHERE fare_amount >= 2.5
