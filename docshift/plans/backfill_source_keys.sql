-- Per target row without a source key: how many document keys map to exactly its values, and the key if only one does.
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
)
SELECT t.id, count(DISTINCT m.source_key) AS candidates,
  CASE WHEN count(DISTINCT m.source_key) = 1 THEN min(m.source_key) END AS source_key
FROM rate_changes t LEFT JOIN m ON t.hotel_id IS NOT DISTINCT FROM m.hotel_id
  AND t.stay_date IS NOT DISTINCT FROM m.stay_date
  AND t.rate_push_transaction_id IS NOT DISTINCT FROM m.rate_push_transaction_id
  AND t.modified_timestamp IS NOT DISTINCT FROM m.modified_timestamp
  AND t.manually_published_by IS NOT DISTINCT FROM m.manually_published_by
  AND t.rate_publish_reason IS NOT DISTINCT FROM m.rate_publish_reason
  AND t.target_id IS NOT DISTINCT FROM m.target_id
  AND t.rate_codes IS NOT DISTINCT FROM m.rate_codes
  AND t.room_type_id IS NOT DISTINCT FROM m.room_type_id
  AND t.prev_published_rate IS NOT DISTINCT FROM m.prev_published_rate
  AND t.prev_published_rate_sent IS NOT DISTINCT FROM m.prev_published_rate_sent
  AND t.new_published_rate IS NOT DISTINCT FROM m.new_published_rate
  AND t.new_published_rate_sent IS NOT DISTINCT FROM m.new_published_rate_sent
  AND t.hotel_currency_code IS NOT DISTINCT FROM m.hotel_currency_code
  AND t.rate_sent_currency_code IS NOT DISTINCT FROM m.rate_sent_currency_code
  AND t.optimization_time IS NOT DISTINCT FROM m.optimization_time
  AND t.optimization_type IS NOT DISTINCT FROM m.optimization_type
WHERE t.source_key IS NULL
GROUP BY t.id
