SELECT CAST(row_number() OVER (ORDER BY hotel_id ASC NULLS LAST, stay_date ASC NULLS LAST, rate_push_transaction_id ASC NULLS LAST) AS INTEGER) AS row_pos,
       hotel_id, stay_date, rate_push_transaction_id
FROM rate_changes
ORDER BY hotel_id ASC NULLS LAST, stay_date ASC NULLS LAST, rate_push_transaction_id ASC NULLS LAST LIMIT 5
