SELECT max(pickup_date) FILTER (pickup_date <= DATE '2024-07-22') AS window_start,
       least(window_start + 7, max(pickup_date)) AS window_end
FROM loadable
HAVING window_start IS NOT NULL
