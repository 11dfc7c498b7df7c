SELECT * FROM grades WHERE check_name = 'invalid_duration'
