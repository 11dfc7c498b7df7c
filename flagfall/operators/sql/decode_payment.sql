SELECT * REPLACE (
    CASE payment_type
        WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute'
        WHEN 6 THEN 'Voided trip' ELSE 'Unknown'
    END AS payment_type
)
FROM trips_raw
