SELECT f.flight_iata,
       f.departure_sched_time AS departure_datetime,
       strftime(f.departure_sched_time, '%H:%M:%S') AS departure_sched_time,
       d.city_code,
       d.country_code,
       d.country_kor AS arrival_country,
       d.city_name AS arrival_city,
       f.arrival_airport,
       strftime(f.arrival_sched_time, '%H:%M:%S') AS arrival_sched_time,
       strftime(f.departure_sched_time, '%Y-%m-%d') AS today
FROM flight_info f
JOIN country_city_code d ON f.arrival_city = d.city_code
