SELECT weather_date, country, city, count(*) AS n_versions,
       count(DISTINCT (weather_condition, max_temp, min_temp, rain_amount)) AS n_forecasts,
       min(created_date) AS first_created, max(created_date) AS last_created,
       max(max_temp) - min(max_temp) AS max_temp_spread
FROM weather
GROUP BY weather_date, country, city
HAVING count(*) > 1
