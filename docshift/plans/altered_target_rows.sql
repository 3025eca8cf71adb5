-- Target rows with values that no version of their source document maps to, and the names of those columns.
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
matched AS (
  SELECT t.id, t.source_key,
    coalesce(bool_or(t.hotel_id IS NOT DISTINCT FROM m.hotel_id), false) AS hotel_id,
    coalesce(bool_or(t.stay_date IS NOT DISTINCT FROM m.stay_date), false) AS stay_date,
    coalesce(bool_or(t.rate_push_transaction_id IS NOT DISTINCT FROM m.rate_push_transaction_id), false) AS rate_push_transaction_id,
    coalesce(bool_or(t.modified_timestamp IS NOT DISTINCT FROM m.modified_timestamp), false) AS modified_timestamp,
    coalesce(bool_or(t.manually_published_by IS NOT DISTINCT FROM m.manually_published_by), false) AS manually_published_by,
    coalesce(bool_or(t.rate_publish_reason IS NOT DISTINCT FROM m.rate_publish_reason), false) AS rate_publish_reason,
    coalesce(bool_or(t.target_id IS NOT DISTINCT FROM m.target_id), false) AS target_id,
    coalesce(bool_or(t.rate_codes IS NOT DISTINCT FROM m.rate_codes), false) AS rate_codes,
    coalesce(bool_or(t.room_type_id IS NOT DISTINCT FROM m.room_type_id), false) AS room_type_id,
    coalesce(bool_or(t.prev_published_rate IS NOT DISTINCT FROM m.prev_published_rate OR abs(t.prev_published_rate - m.prev_published_rate) <= 0.005), false) AS prev_published_rate,
    coalesce(bool_or(t.prev_published_rate_sent IS NOT DISTINCT FROM m.prev_published_rate_sent OR abs(t.prev_published_rate_sent - m.prev_published_rate_sent) <= 0.005), false) AS prev_published_rate_sent,
    coalesce(bool_or(t.new_published_rate IS NOT DISTINCT FROM m.new_published_rate OR abs(t.new_published_rate - m.new_published_rate) <= 0.005), false) AS new_published_rate,
    coalesce(bool_or(t.new_published_rate_sent IS NOT DISTINCT FROM m.new_published_rate_sent OR abs(t.new_published_rate_sent - m.new_published_rate_sent) <= 0.005), false) AS new_published_rate_sent,
    coalesce(bool_or(t.hotel_currency_code IS NOT DISTINCT FROM m.hotel_currency_code), false) AS hotel_currency_code,
    coalesce(bool_or(t.rate_sent_currency_code IS NOT DISTINCT FROM m.rate_sent_currency_code), false) AS rate_sent_currency_code,
    coalesce(bool_or(t.optimization_time IS NOT DISTINCT FROM m.optimization_time), false) AS optimization_time,
    coalesce(bool_or(t.optimization_type IS NOT DISTINCT FROM m.optimization_type), false) AS optimization_type
  FROM rate_changes t JOIN m ON t.source_key = m.source_key
  GROUP BY t.id, t.source_key
),
named AS (
  SELECT id, source_key, list_filter([
    CASE WHEN NOT hotel_id THEN 'hotel_id' END,
    CASE WHEN NOT stay_date THEN 'stay_date' END,
    CASE WHEN NOT rate_push_transaction_id THEN 'rate_push_transaction_id' END,
    CASE WHEN NOT modified_timestamp THEN 'modified_timestamp' END,
    CASE WHEN NOT manually_published_by THEN 'manually_published_by' END,
    CASE WHEN NOT rate_publish_reason THEN 'rate_publish_reason' END,
    CASE WHEN NOT target_id THEN 'target_id' END,
    CASE WHEN NOT rate_codes THEN 'rate_codes' END,
    CASE WHEN NOT room_type_id THEN 'room_type_id' END,
    CASE WHEN NOT prev_published_rate THEN 'prev_published_rate' END,
    CASE WHEN NOT prev_published_rate_sent THEN 'prev_published_rate_sent' END,
    CASE WHEN NOT new_published_rate THEN 'new_published_rate' END,
    CASE WHEN NOT new_published_rate_sent THEN 'new_published_rate_sent' END,
    CASE WHEN NOT hotel_currency_code THEN 'hotel_currency_code' END,
    CASE WHEN NOT rate_sent_currency_code THEN 'rate_sent_currency_code' END,
    CASE WHEN NOT optimization_time THEN 'optimization_time' END,
    CASE WHEN NOT optimization_type THEN 'optimization_type' END
  ], lambda x: x IS NOT NULL) AS altered_columns
  FROM matched
)
SELECT * FROM named WHERE len(altered_columns) > 0
