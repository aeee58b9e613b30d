WITH f AS (
  SELECT *, min(price) OVER (PARTITION BY flight_iata, departure_sched_time, cabin) AS lowest
  FROM flight_price
)
SELECT flight_iata, departure_sched_time, cabin, min(price) AS price,
       coalesce(min(created_date) FILTER (WHERE price = lowest), min(created_date)) AS created_date,
       count(*) AS n_rows
FROM f
GROUP BY flight_iata, departure_sched_time, cabin
