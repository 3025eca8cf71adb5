SELECT CAST(row_number() OVER (ORDER BY record_count DESC, hotel_id ASC NULLS LAST) AS INTEGER) AS rank, hotel_id, record_count
FROM (SELECT hotel_id, CAST(count(*) AS BIGINT) AS record_count FROM rate_changes GROUP BY hotel_id)
ORDER BY record_count DESC, hotel_id ASC NULLS LAST LIMIT 10
