WITH bills AS (
    SELECT *,
           row_number() OVER (alike ORDER BY total_amount)
           <= count(*) FILTER (total_amount > 0) OVER alike AS paired
    FROM loadable
    WHERE NOT isnan(total_amount)
    WINDOW alike AS (
        PARTITION BY taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
                     dropoff_location_id, abs(total_amount)
    )
)
SELECT pickup_date, taxi_type, count(*) AS refunds, count(*) FILTER (paired) AS matched_refunds,
       count(*) FILTER (NOT paired) AS unmatched_refunds,
       round(fsum(if(paired, -total_amount, 0)), 2) AS matched_amount,
       round(fsum(if(paired, 0, -total_amount)), 2) AS unmatched_amount
FROM bills
WHERE total_amount < 0
GROUP BY ALL
