WITH numbers AS (
    SELECT taxi_type, COLUMNS(* EXCLUDE (taxi_type, pickup_datetime, dropoff_datetime))::DOUBLE
    FROM trips_raw
),
cells AS (
    SELECT *, if(isnan(cell), NULL, cell) + 0 AS number
    FROM numbers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (taxi_type))))
)
SELECT taxi_type, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(cell) - count(number) AS nan_count, count(*) FILTER (number = 0) AS zero_count,
       count(*) FILTER (number < 0) AS negative_count, count(DISTINCT number) AS distinct_count,
       min(number) AS min_value, max(number) AS max_value
FROM cells
GROUP BY ALL
