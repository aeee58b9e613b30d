WITH latest AS (
{_rates_latest}
), names AS (
  SELECT DISTINCT country_code, country_kor FROM country_city_code
)
SELECT l.exchange_date, n.country_code, n.country_kor, l.exchange_rate, l.currency_unit
FROM latest l
JOIN names n ON l.country = n.country_kor
