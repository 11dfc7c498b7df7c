SELECT * FROM grades WHERE check_name = 'negative_amounts'
