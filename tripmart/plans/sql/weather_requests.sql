SELECT country, city, lat, lon, 'metric' AS units FROM lat_lon_info
