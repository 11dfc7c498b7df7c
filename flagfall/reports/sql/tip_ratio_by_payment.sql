SELECT payment_type, count(*) AS trips_count, median(tip_ratio) AS median_tip_ratio,
       round(fsum(tip_amount), 2) AS total_tips, round(fsum(fare_amount), 2) AS total_fare
FROM trips
WHERE fare_amount >= 2.5
GROUP BY ALL
ORDER BY median_tip_ratio DESC, payment_type
