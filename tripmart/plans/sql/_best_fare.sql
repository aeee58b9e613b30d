SELECT flight_iata, departure_sched_time, price, cabin
FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_iata, departure_sched_time ORDER BY price, cabin) AS rn
  FROM flight_price
  WHERE price IS NOT NULL AND cabin IS NOT NULL
)
WHERE rn = 1
