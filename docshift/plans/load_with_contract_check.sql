-- Mapped rows that break a length limit or NOT NULL rule of the declared contract, with sorted distinct reasons.
WITH m AS (
SELECT
  CASE WHEN starts_with(v.h, 'ho') THEN substr(v.h, 3) ELSE v.h END AS hotel_id,
  CAST(timezone('UTC', _id.a) AS DATE) AS stay_date,
  coalesce(v.ir[1].v.sr.tid, v.ir[1].v.er.tid) AS rate_push_transaction_id,
  coalesce(v.a, _id.a) AS modified_timestamp,
  CAST(NULL AS VARCHAR) AS manually_published_by,
  CAST(NULL AS VARCHAR) AS rate_publish_reason,
  coalesce(v.ir[1].v.sr.ri, v.ir[1].v.er.ri) AS target_id,
  list_concat(
    coalesce(flatten(list_transform(list_filter(v.ir, lambda x: x.v.sr.ir IS NOT NULL), lambda x: list_transform(x.v.sr.ir, lambda c: c.rc))), CAST([] AS VARCHAR[])),
    coalesce(flatten(list_transform(list_filter(v.ir, lambda x: x.v.er.ir IS NOT NULL), lambda x: list_transform(x.v.er.ir, lambda c: c.rc))), CAST([] AS VARCHAR[]))
  ) AS rate_codes,
  coalesce(v.ir[1].v.sr.pid, v.ir[1].v.er.pid) AS room_type_id,
  CAST(0.0 AS DOUBLE) AS prev_published_rate,
  CAST(0.0 AS DOUBLE) AS prev_published_rate_sent,
  CAST(coalesce(v.ir[1].v.sr.ur.r.v, v.ir[1].v.er.ur.r.v) AS DOUBLE) AS new_published_rate,
  CAST(0.0 AS DOUBLE) AS new_published_rate_sent,
  coalesce(v.ir[1].v.sr.ur.r.c, v.ir[1].v.er.ur.r.c) AS hotel_currency_code,
  coalesce(v.ir[1].v.sr.ur.r.c, v.ir[1].v.er.ur.r.c) AS rate_sent_currency_code,
  CAST(NULL AS VARCHAR) AS optimization_time,
  CAST(NULL AS VARCHAR) AS optimization_type,
  _id.k AS source_key
FROM rate_push_docs
),
r AS (
  SELECT m.source_key, list_sort(list_distinct(list_filter([
      CASE WHEN length(m.hotel_id) > (SELECT max_length FROM table_contract WHERE column_name = 'hotel_id') THEN 'hotel_id:too_long' END,
      CASE WHEN length(m.rate_push_transaction_id) > (SELECT max_length FROM table_contract WHERE column_name = 'rate_push_transaction_id') THEN 'rate_push_transaction_id:too_long' END,
      CASE WHEN length(m.manually_published_by) > (SELECT max_length FROM table_contract WHERE column_name = 'manually_published_by') THEN 'manually_published_by:too_long' END,
      CASE WHEN length(m.rate_publish_reason) > (SELECT max_length FROM table_contract WHERE column_name = 'rate_publish_reason') THEN 'rate_publish_reason:too_long' END,
      CASE WHEN length(m.target_id) > (SELECT max_length FROM table_contract WHERE column_name = 'target_id') THEN 'target_id:too_long' END,
      CASE WHEN length(m.room_type_id) > (SELECT max_length FROM table_contract WHERE column_name = 'room_type_id') THEN 'room_type_id:too_long' END,
      CASE WHEN length(m.hotel_currency_code) > (SELECT max_length FROM table_contract WHERE column_name = 'hotel_currency_code') THEN 'hotel_currency_code:too_long' END,
      CASE WHEN length(m.rate_sent_currency_code) > (SELECT max_length FROM table_contract WHERE column_name = 'rate_sent_currency_code') THEN 'rate_sent_currency_code:too_long' END,
      CASE WHEN length(m.optimization_time) > (SELECT max_length FROM table_contract WHERE column_name = 'optimization_time') THEN 'optimization_time:too_long' END,
      CASE WHEN length(m.optimization_type) > (SELECT max_length FROM table_contract WHERE column_name = 'optimization_type') THEN 'optimization_type:too_long' END,
      CASE WHEN list_max(list_transform(m.rate_codes, lambda x: length(x))) > (SELECT max_length FROM table_contract WHERE column_name = 'rate_codes') THEN 'rate_codes:too_long' END,
      CASE WHEN m.hotel_id IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'hotel_id') THEN 'hotel_id:null' END,
      CASE WHEN m.stay_date IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'stay_date') THEN 'stay_date:null' END,
      CASE WHEN m.rate_push_transaction_id IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'rate_push_transaction_id') THEN 'rate_push_transaction_id:null' END,
      CASE WHEN m.modified_timestamp IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'modified_timestamp') THEN 'modified_timestamp:null' END,
      CASE WHEN m.manually_published_by IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'manually_published_by') THEN 'manually_published_by:null' END,
      CASE WHEN m.rate_publish_reason IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'rate_publish_reason') THEN 'rate_publish_reason:null' END,
      CASE WHEN m.target_id IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'target_id') THEN 'target_id:null' END,
      CASE WHEN m.rate_codes IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'rate_codes') THEN 'rate_codes:null' END,
      CASE WHEN m.room_type_id IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'room_type_id') THEN 'room_type_id:null' END,
      CASE WHEN m.prev_published_rate IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'prev_published_rate') THEN 'prev_published_rate:null' END,
      CASE WHEN m.prev_published_rate_sent IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'prev_published_rate_sent') THEN 'prev_published_rate_sent:null' END,
      CASE WHEN m.new_published_rate IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'new_published_rate') THEN 'new_published_rate:null' END,
      CASE WHEN m.new_published_rate_sent IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'new_published_rate_sent') THEN 'new_published_rate_sent:null' END,
      CASE WHEN m.hotel_currency_code IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'hotel_currency_code') THEN 'hotel_currency_code:null' END,
      CASE WHEN m.rate_sent_currency_code IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'rate_sent_currency_code') THEN 'rate_sent_currency_code:null' END,
      CASE WHEN m.optimization_time IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'optimization_time') THEN 'optimization_time:null' END,
      CASE WHEN m.optimization_type IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'optimization_type') THEN 'optimization_type:null' END,
      CASE WHEN m.source_key IS NULL AND (SELECT NOT is_nullable AND NOT is_generated FROM table_contract WHERE column_name = 'source_key') THEN 'source_key:null' END
    ], lambda x: x IS NOT NULL))) AS reasons
  FROM m
)
SELECT source_key, reasons FROM r WHERE len(reasons) > 0
