SELECT exchange_date, country, exchange_rate, currency_unit, created_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY exchange_date, country
    ORDER BY created_date DESC NULLS LAST, exchange_rate DESC NULLS LAST, currency_unit DESC NULLS LAST) AS rn
  FROM exchange_rate
)
WHERE rn = 1
