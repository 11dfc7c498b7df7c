SELECT * FROM grades
