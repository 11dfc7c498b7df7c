WITH readings AS (
    SELECT pickup_date, taxi_type, 'trip_distance' AS measure, trip_distance AS value FROM trips
    UNION ALL SELECT pickup_date, taxi_type, 'total_amount', total_amount FROM trips
    UNION ALL SELECT pickup_date, taxi_type, 'duration', secs FROM trips WHERE secs IS NOT NULL
),
shares AS (
    SELECT pickup_date + age::INT AS day, taxi_type, measure, age,
           sum((age = 0)::INT) OVER so_far / nullif(sum((age = 0)::INT) OVER whole, 0) AS of_day,
           sum((age > 0)::INT) OVER so_far / nullif(sum((age > 0)::INT) OVER whole, 0) AS of_week
    FROM (SELECT *, unnest(range(8)) AS age FROM readings)
    WINDOW whole AS (PARTITION BY pickup_date + age::INT, taxi_type, measure),
           so_far AS (PARTITION BY pickup_date + age::INT, taxi_type, measure ORDER BY value)
)
SELECT day AS pickup_date, taxi_type, measure,
       count(*) FILTER (age = 0) AS day_values,
       count(*) FILTER (age > 0) AS baseline_values,
       (count(DISTINCT age) FILTER (age > 0))::INT AS baseline_days,
       day_values / (baseline_values / nullif(baseline_days, 0)) AS volume_ratio,
       max(abs(of_day - of_week)) AS drift
FROM shares GROUP BY day, taxi_type, measure HAVING day_values > 0
