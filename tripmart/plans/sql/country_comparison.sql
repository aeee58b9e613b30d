WITH board AS (
{_board}
), best AS (
{_best_fare}
), priced AS (
  SELECT board.today, board.country_code, count(DISTINCT (board.flight_iata, board.departure_datetime)) AS n_flights,
         min(best.price) AS min_price
  FROM board
  JOIN best ON board.flight_iata = best.flight_iata AND board.departure_datetime = best.departure_sched_time
  GROUP BY board.today, board.country_code
), weather_latest AS (
{_weather_latest}
), calendar AS (
  SELECT DISTINCT w.weather_date, d.country_code, d.city_code, w.weather_condition, w.max_temp, w.min_temp, w.rain_amount
  FROM weather_latest w
  JOIN country_city_code d ON w.country = d.country_code AND w.city = d.weather_city
), skies AS (
  SELECT weather_date, country_code, avg(max_temp) AS avg_max_temp, avg(rain_amount) AS avg_rain
  FROM calendar
  GROUP BY weather_date, country_code
), rates_latest AS (
{_rates_latest}
), series AS (
  SELECT n.country_code, l.exchange_date, max(l.exchange_rate) AS rate
  FROM rates_latest l
  JOIN (SELECT DISTINCT country_code, country_kor FROM country_city_code) n ON l.country = n.country_kor
  GROUP BY n.country_code, l.exchange_date
), now_and_before AS (
  SELECT p.*, CAST(p.today AS DATE) AS day,
         (SELECT max(exchange_date) FROM series s WHERE s.country_code = p.country_code AND s.exchange_date <= CAST(p.today AS DATE)) AS last_date,
         (SELECT max(exchange_date) FROM series s WHERE s.country_code = p.country_code AND s.exchange_date <= CAST(p.today AS DATE) - 30) AS before_date
  FROM priced p
)
SELECT p.today, p.country_code, p.n_flights, p.min_price, w.avg_max_temp, w.avg_rain, a.rate AS exchange_rate, b.rate AS rate_before,
       a.rate / nullif(b.rate, 0) - 1 AS rate_change
FROM now_and_before p
LEFT JOIN skies w ON w.weather_date = p.day AND w.country_code = p.country_code
LEFT JOIN series a ON a.country_code = p.country_code AND a.exchange_date = p.last_date
LEFT JOIN series b ON b.country_code = p.country_code AND b.exchange_date = p.before_date
