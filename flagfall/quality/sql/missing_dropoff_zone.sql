SELECT * FROM grades WHERE check_name = 'missing_dropoff_zone'
