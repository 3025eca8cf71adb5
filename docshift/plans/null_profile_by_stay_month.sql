SELECT CAST(date_trunc('month', stay_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE hotel_id IS NULL) AS BIGINT) AS null_hotel_id,
  CAST(count(*) FILTER (WHERE rate_push_transaction_id IS NULL) AS BIGINT) AS null_transaction_id,
  CAST(count(*) FILTER (WHERE new_published_rate IS NULL) AS BIGINT) AS null_rate,
  CAST(count(*) FILTER (WHERE hotel_currency_code IS NULL) AS BIGINT) AS null_currency
FROM rate_changes GROUP BY 1
