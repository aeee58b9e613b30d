{_weather_latest}
