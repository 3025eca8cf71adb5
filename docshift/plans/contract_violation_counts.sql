-- Per length-limited contract column: mapped rows longer than the limit (for rate_codes, holding a longer element).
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
l AS (
  SELECT 'hotel_id' AS column_name, length(hotel_id) AS len FROM m UNION ALL
  SELECT 'rate_push_transaction_id' AS column_name, length(rate_push_transaction_id) AS len FROM m UNION ALL
  SELECT 'manually_published_by' AS column_name, length(manually_published_by) AS len FROM m UNION ALL
  SELECT 'rate_publish_reason' AS column_name, length(rate_publish_reason) AS len FROM m UNION ALL
  SELECT 'target_id' AS column_name, length(target_id) AS len FROM m UNION ALL
  SELECT 'room_type_id' AS column_name, length(room_type_id) AS len FROM m UNION ALL
  SELECT 'hotel_currency_code' AS column_name, length(hotel_currency_code) AS len FROM m UNION ALL
  SELECT 'rate_sent_currency_code' AS column_name, length(rate_sent_currency_code) AS len FROM m UNION ALL
  SELECT 'optimization_time' AS column_name, length(optimization_time) AS len FROM m UNION ALL
  SELECT 'optimization_type' AS column_name, length(optimization_type) AS len FROM m UNION ALL
  SELECT 'rate_codes', list_max(list_transform(rate_codes, lambda x: length(x))) FROM m
)
SELECT c.column_name, c.max_length,
       CAST(count(l.len) FILTER (WHERE l.len > c.max_length) AS BIGINT) AS too_long
FROM table_contract c LEFT JOIN l ON l.column_name = c.column_name
WHERE c.max_length IS NOT NULL
GROUP BY c.ordinal, c.column_name, c.max_length
