SELECT flight_iata, departure_sched_time, arrival_city, arrival_airport, departure_airport, arrival_sched_time,
       created_date, count(*) AS n_copies
FROM flight_info
GROUP BY ALL
