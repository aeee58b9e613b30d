SELECT exchange_date, country, count(*) AS n_versions, count(DISTINCT exchange_rate) AS n_rates,
       min(exchange_rate) AS min_rate, max(exchange_rate) AS max_rate,
       min(created_date) AS first_created, max(created_date) AS last_created
FROM exchange_rate
GROUP BY exchange_date, country
HAVING count(*) > 1
