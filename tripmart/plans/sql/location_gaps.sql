SELECT DISTINCT 'no_weather_city' AS kind, country_code AS country, weather_city AS city, city_code
FROM country_city_code WHERE weather_city IS NULL
UNION
SELECT DISTINCT 'no_location', d.country_code, d.weather_city, d.city_code
FROM country_city_code d
WHERE NOT EXISTS (SELECT 1 FROM lat_lon_info l WHERE l.country = d.country_code AND l.city = d.weather_city)
UNION
SELECT DISTINCT 'no_dimension', l.country, l.city, CAST(NULL AS VARCHAR)
FROM lat_lon_info l
WHERE NOT EXISTS (SELECT 1 FROM country_city_code d WHERE l.country = d.country_code AND l.city = d.weather_city)
