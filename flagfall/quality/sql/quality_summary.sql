SELECT count(*) FILTER (failed_rows > 0) AS checks_not_ok, count(*) AS checks FROM grades
