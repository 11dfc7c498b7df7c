SELECT * FROM grades WHERE check_name = 'extreme_distance'
