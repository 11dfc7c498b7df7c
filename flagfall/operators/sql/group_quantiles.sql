SELECT taxi_type,
       quantile_cont(total_amount, 0.25) AS total_amount_p25,
       quantile_cont(total_amount, 0.5) AS total_amount_p50,
       quantile_cont(total_amount, 0.75) AS total_amount_p75,
       count(*) AS trips_count
FROM fact
GROUP BY ALL
