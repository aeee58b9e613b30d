WITH board AS (
{_board}
{_day}
), best AS (
{_best_fare}
), priced AS (
  SELECT board.*, best.price, best.cabin
  FROM board
  JOIN best ON board.flight_iata = best.flight_iata AND board.departure_datetime = best.departure_sched_time
), weather_latest AS (
{_weather_latest}
), weather_day AS (
  SELECT d.city_code, w.weather_condition, w.max_temp, w.min_temp, w.rain_amount
  FROM weather_latest w
  JOIN country_city_code d ON w.country = d.country_code AND w.city = d.weather_city
  WHERE w.weather_date = DATE ':as_of'
), rates_latest AS (
{_rates_latest}
), rates AS (
  SELECT n.country_code, l.exchange_rate, l.currency_unit
  FROM rates_latest l
  JOIN (SELECT DISTINCT country_code, country_kor FROM country_city_code) n ON l.country = n.country_kor
  WHERE l.exchange_date = (SELECT max(exchange_date) FROM exchange_rate)
), coords AS (
{_coords}
)
SELECT p.*, w.weather_condition, w.max_temp, w.min_temp, w.rain_amount, r.exchange_rate, r.currency_unit,
       c.lat AS arrival_lat, c.lon AS arrival_lon
FROM priced p
LEFT JOIN weather_day w ON p.city_code = w.city_code
LEFT JOIN rates r ON p.country_code = r.country_code
LEFT JOIN coords c ON p.city_code = c.city_code
