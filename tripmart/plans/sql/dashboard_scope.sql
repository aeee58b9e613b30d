WITH weather_latest AS (
{_weather_latest}
), coords AS (
{_coords}
), cities AS (
  SELECT DISTINCT country_code, city_code FROM country_city_code
), flown AS (
  SELECT f.arrival_city, count(*) AS n_flights, count(p.flight_iata) AS n_priced
  FROM (SELECT DISTINCT arrival_city, flight_iata, departure_sched_time FROM flight_info) f
  LEFT JOIN (SELECT DISTINCT flight_iata, departure_sched_time FROM flight_price WHERE price IS NOT NULL AND cabin IS NOT NULL) p
    ON f.flight_iata = p.flight_iata AND f.departure_sched_time = p.departure_sched_time
  GROUP BY f.arrival_city
), located AS (
  SELECT DISTINCT country_code, city_code FROM coords WHERE lat IS NOT NULL AND lon IS NOT NULL
), skies AS (
  SELECT d.country_code, d.city_code, count(DISTINCT w.weather_date) AS n_weather_days
  FROM weather_latest w
  JOIN country_city_code d ON w.country = d.country_code AND w.city = d.weather_city
  GROUP BY d.country_code, d.city_code
), quotes AS (
  SELECT d.country_code, count(DISTINCT r.exchange_date) AS n_rate_days
  FROM exchange_rate r
  JOIN country_city_code d ON r.country = d.country_kor
  GROUP BY d.country_code
), counted AS (
  SELECT c.country_code, c.city_code, coalesce(f.n_flights, 0) AS n_flights, coalesce(f.n_priced, 0) AS n_priced,
         l.city_code IS NOT NULL AS located, coalesce(w.n_weather_days, 0) AS n_weather_days, coalesce(q.n_rate_days, 0) AS n_rate_days
  FROM cities c
  LEFT JOIN flown f ON f.arrival_city = c.city_code
  LEFT JOIN located l ON l.country_code = c.country_code AND l.city_code = c.city_code
  LEFT JOIN skies w ON w.country_code = c.country_code AND w.city_code = c.city_code
  LEFT JOIN quotes q ON q.country_code = c.country_code
)
SELECT *, located AND n_flights > 0 AND n_priced > 0 AND n_weather_days > 0 AND n_rate_days > 0 AS complete
FROM counted
