SELECT hotel_currency_code, CAST(count(*) AS BIGINT) AS count FROM rate_changes
WHERE hotel_currency_code IS NOT NULL GROUP BY 1 ORDER BY count DESC, hotel_currency_code
