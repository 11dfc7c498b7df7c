SELECT * FROM fact WHERE taxi_type = 'yellow' AND strftime(pickup_date, '%Y%m') = '202401'
