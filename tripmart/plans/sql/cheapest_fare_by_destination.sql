WITH board AS (
{_board}
), best AS (
{_best_fare}
), priced AS (
  SELECT board.*, best.price, best.cabin,
         min(best.price) OVER (PARTITION BY board.today, board.city_code) AS lowest
  FROM board
  JOIN best ON board.flight_iata = best.flight_iata AND board.departure_datetime = best.departure_sched_time
)
SELECT today, city_code, min(country_code) AS country_code, min(price) AS min_price, max(price) AS max_price,
       count(DISTINCT flight_iata || '|' || CAST(departure_datetime AS VARCHAR)) AS n_priced,
       min(flight_iata) FILTER (WHERE price = lowest) AS cheapest_flight
FROM priced
GROUP BY today, city_code
