WITH board AS (
{_board}
)
SELECT today, country_code, city_code, min(arrival_country) AS arrival_country, min(arrival_city) AS arrival_city,
       count(DISTINCT flight_iata || '|' || CAST(departure_datetime AS VARCHAR)) AS n_flights, count(*) AS n_rows
FROM board
GROUP BY today, country_code, city_code
