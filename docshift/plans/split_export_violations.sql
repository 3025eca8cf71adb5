-- Export rows that break a length limit (untrimmed text) or NOT NULL rule of the contract; rate_codes not checked.
WITH r AS (
  SELECT e.line_no, list_sort(list_distinct(list_filter([
      CASE WHEN length(e.hotel_id) > (SELECT max_length FROM table_contract WHERE column_name = 'hotel_id') THEN 'hotel_id:too_long' END,
      CASE WHEN e.hotel_id IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'hotel_id') THEN 'hotel_id:null' END,
      CASE WHEN length(e.stay_date) > (SELECT max_length FROM table_contract WHERE column_name = 'stay_date') THEN 'stay_date:too_long' END,
      CASE WHEN e.stay_date IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'stay_date') THEN 'stay_date:null' END,
      CASE WHEN length(e.rate_push_transaction_id) > (SELECT max_length FROM table_contract WHERE column_name = 'rate_push_transaction_id') THEN 'rate_push_transaction_id:too_long' END,
      CASE WHEN e.rate_push_transaction_id IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'rate_push_transaction_id') THEN 'rate_push_transaction_id:null' END,
      CASE WHEN length(e.modified_timestamp) > (SELECT max_length FROM table_contract WHERE column_name = 'modified_timestamp') THEN 'modified_timestamp:too_long' END,
      CASE WHEN e.modified_timestamp IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'modified_timestamp') THEN 'modified_timestamp:null' END,
      CASE WHEN length(e.manually_published_by) > (SELECT max_length FROM table_contract WHERE column_name = 'manually_published_by') THEN 'manually_published_by:too_long' END,
      CASE WHEN e.manually_published_by IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'manually_published_by') THEN 'manually_published_by:null' END,
      CASE WHEN length(e.rate_publish_reason) > (SELECT max_length FROM table_contract WHERE column_name = 'rate_publish_reason') THEN 'rate_publish_reason:too_long' END,
      CASE WHEN e.rate_publish_reason IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'rate_publish_reason') THEN 'rate_publish_reason:null' END,
      CASE WHEN length(e.target_id) > (SELECT max_length FROM table_contract WHERE column_name = 'target_id') THEN 'target_id:too_long' END,
      CASE WHEN e.target_id IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'target_id') THEN 'target_id:null' END,
      CASE WHEN length(e.room_type_id) > (SELECT max_length FROM table_contract WHERE column_name = 'room_type_id') THEN 'room_type_id:too_long' END,
      CASE WHEN e.room_type_id IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'room_type_id') THEN 'room_type_id:null' END,
      CASE WHEN length(e.prev_published_rate) > (SELECT max_length FROM table_contract WHERE column_name = 'prev_published_rate') THEN 'prev_published_rate:too_long' END,
      CASE WHEN e.prev_published_rate IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'prev_published_rate') THEN 'prev_published_rate:null' END,
      CASE WHEN length(e.prev_published_rate_sent) > (SELECT max_length FROM table_contract WHERE column_name = 'prev_published_rate_sent') THEN 'prev_published_rate_sent:too_long' END,
      CASE WHEN e.prev_published_rate_sent IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'prev_published_rate_sent') THEN 'prev_published_rate_sent:null' END,
      CASE WHEN length(e.new_published_rate) > (SELECT max_length FROM table_contract WHERE column_name = 'new_published_rate') THEN 'new_published_rate:too_long' END,
      CASE WHEN e.new_published_rate IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'new_published_rate') THEN 'new_published_rate:null' END,
      CASE WHEN length(e.new_published_rate_sent) > (SELECT max_length FROM table_contract WHERE column_name = 'new_published_rate_sent') THEN 'new_published_rate_sent:too_long' END,
      CASE WHEN e.new_published_rate_sent IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'new_published_rate_sent') THEN 'new_published_rate_sent:null' END,
      CASE WHEN length(e.hotel_currency_code) > (SELECT max_length FROM table_contract WHERE column_name = 'hotel_currency_code') THEN 'hotel_currency_code:too_long' END,
      CASE WHEN e.hotel_currency_code IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'hotel_currency_code') THEN 'hotel_currency_code:null' END,
      CASE WHEN length(e.rate_sent_currency_code) > (SELECT max_length FROM table_contract WHERE column_name = 'rate_sent_currency_code') THEN 'rate_sent_currency_code:too_long' END,
      CASE WHEN e.rate_sent_currency_code IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'rate_sent_currency_code') THEN 'rate_sent_currency_code:null' END,
      CASE WHEN length(e.optimization_time) > (SELECT max_length FROM table_contract WHERE column_name = 'optimization_time') THEN 'optimization_time:too_long' END,
      CASE WHEN e.optimization_time IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'optimization_time') THEN 'optimization_time:null' END
    ], lambda x: x IS NOT NULL))) AS reasons
  FROM rate_change_export e
)
SELECT line_no, reasons FROM r WHERE len(reasons) > 0
