SELECT * FROM grades WHERE check_name = 'missing_pickup_zone'
