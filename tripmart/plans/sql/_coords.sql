SELECT d.country_code, d.city_code, l.lat, l.lon
FROM lat_lon_info l
JOIN country_city_code d ON l.country = d.country_code AND l.city = d.weather_city
