SELECT flight_iata, departure_sched_time, cabin, count(*) AS n_rows, count(DISTINCT price) AS n_prices,
       count(*) - count(price) AS n_null_prices, min(price) AS min_price, max(price) AS max_price
FROM flight_price
GROUP BY flight_iata, departure_sched_time, cabin
HAVING count(DISTINCT price) > 1
