WITH latest AS (
{_weather_latest}
)
SELECT w.weather_date AS date, d.country_code, d.city_code, w.weather_condition, w.max_temp, w.min_temp,
       w.rain_amount
FROM latest w
JOIN country_city_code d ON w.country = d.country_code AND w.city = d.weather_city
