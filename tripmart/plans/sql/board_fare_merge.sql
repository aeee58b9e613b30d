WITH board AS (
{_board}
{_day}
), best AS (
{_best_fare}
)
SELECT board.*, best.price, best.cabin
FROM board
LEFT JOIN best ON board.flight_iata = best.flight_iata AND board.departure_datetime = best.departure_sched_time
