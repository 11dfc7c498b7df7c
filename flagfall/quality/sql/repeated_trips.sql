WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY loadable) AS copy_no FROM loadable)
SELECT pickup_date, taxi_type, count(*) AS row_count,
       count(*) FILTER (copy_no = 1) AS distinct_rows,
       count(*) FILTER (copy_no > 1) AS surplus_rows, max(copy_no) AS max_copies,
       round(fsum(if(copy_no > 1 AND NOT isnan(total_amount), total_amount, 0)), 2)
           AS surplus_revenue
FROM numbered
GROUP BY ALL
