SELECT pickup_datetime::DATE AS pickup_date, bool_or(late) AS reloaded,
       count(*) FILTER (NOT late) AS rows_before, count(*) AS rows_after,
       round(fsum(if(NOT isnan(total_amount), total_amount, 0)), 2) AS total_revenue
FROM (SELECT *, false AS late FROM trips_raw UNION ALL SELECT *, true FROM trips_late)
WHERE pickup_datetime >= TIMESTAMP '2024-01-01'
GROUP BY ALL
