WITH n AS (
  SELECT unnest(['id','hotel_id','stay_date','rate_push_transaction_id','modified_timestamp','manually_published_by',
                 'rate_publish_reason','target_id','rate_codes','room_type_id','prev_published_rate','prev_published_rate_sent',
                 'new_published_rate','new_published_rate_sent','hotel_currency_code','rate_sent_currency_code',
                 'optimization_time','optimization_type','source_key']) AS name,
         unnest([count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE hotel_id IS NULL), count(*) FILTER (WHERE stay_date IS NULL),
                 count(*) FILTER (WHERE rate_push_transaction_id IS NULL), count(*) FILTER (WHERE modified_timestamp IS NULL),
                 count(*) FILTER (WHERE manually_published_by IS NULL), count(*) FILTER (WHERE rate_publish_reason IS NULL),
                 count(*) FILTER (WHERE target_id IS NULL), count(*) FILTER (WHERE rate_codes IS NULL), count(*) FILTER (WHERE room_type_id IS NULL),
                 count(*) FILTER (WHERE prev_published_rate IS NULL), count(*) FILTER (WHERE prev_published_rate_sent IS NULL),
                 count(*) FILTER (WHERE new_published_rate IS NULL), count(*) FILTER (WHERE new_published_rate_sent IS NULL),
                 count(*) FILTER (WHERE hotel_currency_code IS NULL), count(*) FILTER (WHERE rate_sent_currency_code IS NULL),
                 count(*) FILTER (WHERE optimization_time IS NULL), count(*) FILTER (WHERE optimization_type IS NULL),
                 count(*) FILTER (WHERE source_key IS NULL)]) AS nulls
  FROM rate_changes)
SELECT c.ordinal, c.column_name, c.sql_type, c.is_nullable, c.column_default, CAST(n.nulls AS BIGINT) AS null_count
FROM table_contract c LEFT JOIN n ON c.column_name = n.name ORDER BY c.ordinal
