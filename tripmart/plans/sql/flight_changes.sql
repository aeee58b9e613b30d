WITH versions AS (
  SELECT flight_iata, departure_sched_time, arrival_city, arrival_airport, departure_airport, arrival_sched_time,
         created_date, count(*) AS copies
  FROM flight_info
  GROUP BY ALL
)
SELECT flight_iata, departure_sched_time, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions,
       min(arrival_sched_time) AS min_arrival, max(arrival_sched_time) AS max_arrival
FROM versions
GROUP BY flight_iata, departure_sched_time
HAVING count(*) > 1
