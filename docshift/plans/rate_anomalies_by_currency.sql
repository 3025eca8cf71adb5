-- Per currency: rows and rates that are missing, zero, negative or the 9999999 placeholder.
SELECT hotel_currency_code, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE new_published_rate IS NULL) AS BIGINT) AS missing_rates,
  CAST(count(*) FILTER (WHERE new_published_rate = 0) AS BIGINT) AS zero_rates,
  CAST(count(*) FILTER (WHERE new_published_rate < 0) AS BIGINT) AS negative_rates,
  CAST(count(*) FILTER (WHERE new_published_rate >= 9999999) AS BIGINT) AS placeholder_rates
FROM rate_changes GROUP BY 1
