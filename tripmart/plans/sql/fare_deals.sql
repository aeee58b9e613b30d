WITH board AS (
{_board}
), best AS (
{_best_fare}
), priced AS (
    SELECT DISTINCT board.today, board.city_code, board.flight_iata, board.departure_datetime, best.price, best.cabin
    FROM board
    JOIN best ON board.flight_iata = best.flight_iata AND board.departure_datetime = best.departure_sched_time
), compared AS (
    SELECT priced.*, count(earlier.price) AS n_usual, median(CAST(earlier.price AS DOUBLE)) AS usual_price
    FROM priced
    LEFT JOIN priced AS earlier
        ON earlier.city_code = priced.city_code AND earlier.cabin = priced.cabin
        AND CAST(earlier.today AS DATE) BETWEEN CAST(priced.today AS DATE) - 28 AND CAST(priced.today AS DATE) - 1
    GROUP BY ALL
)
SELECT *, CAST(price AS DOUBLE) / nullif(usual_price, 0) AS ratio
FROM compared
