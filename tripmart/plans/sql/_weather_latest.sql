SELECT weather_date, country, city, weather_condition, max_temp, min_temp, rain_amount, created_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY weather_date, country, city
    ORDER BY created_date DESC NULLS LAST, max_temp DESC NULLS LAST, min_temp DESC NULLS LAST,
             rain_amount DESC NULLS LAST, weather_condition DESC NULLS LAST) AS rn
  FROM weather
)
WHERE rn = 1
