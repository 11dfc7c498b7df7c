SELECT min(pickup_date) AS next_day
FROM loadable
WHERE pickup_date > DATE '2024-07-22'
HAVING count(*) > 0
