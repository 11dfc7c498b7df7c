WITH pickups AS (
    SELECT 'yellow' AS taxi_type, file_month, tpep_pickup_datetime AS moment FROM yellow_tripdata
    UNION ALL
    SELECT 'green', file_month, lpep_pickup_datetime FROM green_tripdata
),
sorted AS (
    SELECT *,
           CASE WHEN moment IS NULL THEN 'null'
                WHEN moment < TIMESTAMP '2024-01-01' THEN 'early'
                WHEN last_day(moment) != last_day(file_month) THEN 'other'
                ELSE 'own' END AS kind
    FROM pickups
)
SELECT taxi_type, file_month, count(*) AS row_count,
       count(*) FILTER (kind = 'null') AS null_pickups,
       count(*) FILTER (kind = 'early') AS before_floor,
       count(*) FILTER (kind = 'other') AS other_month,
       count(*) FILTER (kind = 'own') AS in_month,
       (day(last_day(file_month)) - count(DISTINCT day(moment)) FILTER (kind = 'own'))::INT
           AS days_missing
FROM sorted
GROUP BY taxi_type, file_month
