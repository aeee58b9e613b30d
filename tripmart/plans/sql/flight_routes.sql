WITH board AS (
{_board}
{_day}
), coords AS (
{_coords}
)
SELECT b.flight_iata, b.departure_sched_time, b.city_code, b.country_code,
       c.lat AS arrival_lat, c.lon AS arrival_lon, b.today,
       (SELECT lat FROM coords WHERE city_code = 'ICN') AS departure_lat,
       (SELECT lon FROM coords WHERE city_code = 'ICN') AS departure_lon
FROM board b
JOIN coords c ON b.city_code = c.city_code
