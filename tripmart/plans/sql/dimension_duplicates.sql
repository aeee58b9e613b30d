WITH versions AS (
  SELECT country_code, city_name, city_code, country_name, unused, weather_city, country_kor, count(*) AS copies
  FROM country_city_code
  GROUP BY ALL
)
SELECT city_code, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM versions
GROUP BY city_code
HAVING sum(copies) > 1
