SELECT arrival_city AS code, count(*) AS n_rows,
       count(DISTINCT flight_iata || '|' || CAST(departure_sched_time AS VARCHAR)) AS n_flights,
       min(departure_sched_time) AS first_departure, max(departure_sched_time) AS last_departure
FROM flight_info f
WHERE NOT EXISTS (SELECT 1 FROM country_city_code d WHERE d.city_code = f.arrival_city)
GROUP BY arrival_city
