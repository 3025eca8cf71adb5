WITH expected AS (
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
s AS (SELECT hotel_id, stay_date, rate_push_transaction_id, modified_timestamp, manually_published_by, rate_publish_reason, target_id, rate_codes, room_type_id, prev_published_rate, prev_published_rate_sent, new_published_rate, new_published_rate_sent, hotel_currency_code, rate_sent_currency_code, optimization_time, optimization_type, source_key, 1 AS sgn FROM expected UNION ALL SELECT hotel_id, stay_date, rate_push_transaction_id, modified_timestamp, manually_published_by, rate_publish_reason, target_id, rate_codes, room_type_id, prev_published_rate, prev_published_rate_sent, new_published_rate, new_published_rate_sent, hotel_currency_code, rate_sent_currency_code, optimization_time, optimization_type, source_key, -1 AS sgn FROM rate_changes),
n AS (SELECT hotel_id, stay_date, rate_push_transaction_id, modified_timestamp, manually_published_by, rate_publish_reason, target_id, rate_codes, room_type_id, prev_published_rate, prev_published_rate_sent, new_published_rate, new_published_rate_sent, hotel_currency_code, rate_sent_currency_code, optimization_time, optimization_type, source_key, sum(sgn) AS net FROM s GROUP BY ALL)
SELECT CASE WHEN net > 0 THEN 'expected' ELSE 'actual' END AS side, CAST(abs(net) AS BIGINT) AS copies, hotel_id, stay_date, rate_push_transaction_id, modified_timestamp, manually_published_by, rate_publish_reason, target_id, rate_codes, room_type_id, prev_published_rate, prev_published_rate_sent, new_published_rate, new_published_rate_sent, hotel_currency_code, rate_sent_currency_code, optimization_time, optimization_type, source_key
FROM n WHERE net <> 0
