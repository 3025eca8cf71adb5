SELECT min(id) AS id, hotel_id, stay_date, rate_push_transaction_id, modified_timestamp, manually_published_by, rate_publish_reason, target_id, rate_codes, room_type_id, prev_published_rate, prev_published_rate_sent, new_published_rate, new_published_rate_sent, hotel_currency_code, rate_sent_currency_code, optimization_time, optimization_type, source_key FROM rate_changes GROUP BY ALL
