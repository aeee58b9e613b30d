SELECT 'flight_iata' AS "column", count(*) AS n_rows, count(*) - count(flight_iata) AS n_null, count(DISTINCT flight_iata) AS n_distinct FROM flight_info
UNION ALL
SELECT 'departure_sched_time' AS "column", count(*) AS n_rows, count(*) - count(departure_sched_time) AS n_null, count(DISTINCT departure_sched_time) AS n_distinct FROM flight_info
UNION ALL
SELECT 'arrival_city' AS "column", count(*) AS n_rows, count(*) - count(arrival_city) AS n_null, count(DISTINCT arrival_city) AS n_distinct FROM flight_info
UNION ALL
SELECT 'arrival_airport' AS "column", count(*) AS n_rows, count(*) - count(arrival_airport) AS n_null, count(DISTINCT arrival_airport) AS n_distinct FROM flight_info
UNION ALL
SELECT 'departure_airport' AS "column", count(*) AS n_rows, count(*) - count(departure_airport) AS n_null, count(DISTINCT departure_airport) AS n_distinct FROM flight_info
UNION ALL
SELECT 'arrival_sched_time' AS "column", count(*) AS n_rows, count(*) - count(arrival_sched_time) AS n_null, count(DISTINCT arrival_sched_time) AS n_distinct FROM flight_info
UNION ALL
SELECT 'created_date' AS "column", count(*) AS n_rows, count(*) - count(created_date) AS n_null, count(DISTINCT created_date) AS n_distinct FROM flight_info
