WITH graded AS (
    SELECT pickup_date AS loaded_through, check_name,
           (sum(count(*)) OVER so_far)::BIGINT AS total_rows,
           (sum(count(*) FILTER (broken)) OVER so_far)::BIGINT AS failed_rows,
           failed_rows / total_rows AS fail_ratio,
           CASE WHEN fail_ratio > 0.01 THEN 'FAIL' WHEN failed_rows > 0 THEN 'WARNING' ELSE 'OK' END
               AS status
    FROM verdicts
    GROUP BY pickup_date, check_name
    WINDOW so_far AS (PARTITION BY check_name ORDER BY pickup_date)
),
streaks AS (
    SELECT *,
           row_number() OVER (PARTITION BY check_name ORDER BY loaded_through)
           - row_number() OVER (PARTITION BY check_name, status ORDER BY loaded_through) AS streak
    FROM graded
)
SELECT * EXCLUDE (streak),
       min(loaded_through) OVER (PARTITION BY check_name, status, streak) AS status_since
FROM streaks
