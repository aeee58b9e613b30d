WITH board AS (
{_board}
), best AS (
{_best_fare}
)
SELECT board.*, best.price, best.cabin
FROM board
JOIN best ON board.flight_iata = best.flight_iata AND board.departure_datetime = best.departure_sched_time
