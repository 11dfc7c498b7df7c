WITH delivery AS (
    SELECT *, pickup_datetime::DATE AS pickup_date
    FROM trips_restated
    WHERE pickup_datetime >= TIMESTAMP '2024-01-01'
),
sides AS (
    SELECT *, -1 AS side FROM loadable SEMI JOIN delivery USING (pickup_date)
    UNION ALL
    SELECT *, 1 FROM delivery
    UNION ALL
    SELECT *, 0 FROM (FROM loadable INTERSECT ALL FROM delivery)
)
SELECT pickup_date, count(*) FILTER (side = -1) AS old_rows, count(*) FILTER (side = 1) AS new_rows,
       count(*) FILTER (side = 0) AS unchanged_rows, old_rows - unchanged_rows AS removed_rows,
       new_rows - unchanged_rows AS added_rows,
       round(fsum(side * if(NOT isnan(total_amount), total_amount, 0)), 2) AS revenue_change
FROM sides
GROUP BY pickup_date
