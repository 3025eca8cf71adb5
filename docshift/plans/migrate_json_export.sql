-- Export lines holding a JSON object, parsed with the document shape (instants and rates read leniently) and mapped.
WITH d AS (
  SELECT line_no, json_transform(body, '{"_id":{"k":"BIGINT","a":"JSON"},"v":{"h":"VARCHAR","a":"JSON","ir":[{"v":{"sr":{"tid":"VARCHAR","ri":"VARCHAR","pid":"VARCHAR","ur":{"r":{"v":"JSON","c":"VARCHAR"}},"ir":[{"rc":"VARCHAR"}]},"er":{"tid":"VARCHAR","ri":"VARCHAR","pid":"VARCHAR","ur":{"r":{"v":"JSON","c":"VARCHAR"}},"ir":[{"rc":"VARCHAR"}]}}}]}}') AS doc
  FROM rate_push_json
  WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
)
SELECT
  line_no,
  CASE WHEN starts_with(doc.v.h, 'ho') THEN substr(doc.v.h, 3) ELSE doc.v.h END AS hotel_id,
  CAST(timezone('UTC', CASE json_type(doc._id.a) WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(doc._id.a, '$')), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})') THEN CAST(trim(json_extract_string(doc._id.a, '$')) AS TIMESTAMPTZ) END WHEN 'OBJECT' THEN CASE json_type(json_extract(doc._id.a, '$."$date"')) WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(json_extract(doc._id.a, '$."$date"'), '$')), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})') THEN CAST(trim(json_extract_string(json_extract(doc._id.a, '$."$date"'), '$')) AS TIMESTAMPTZ) END WHEN 'BIGINT' THEN epoch_ms(CAST(json_extract_string(json_extract(doc._id.a, '$."$date"'), '$') AS BIGINT)) WHEN 'UBIGINT' THEN epoch_ms(CAST(json_extract_string(json_extract(doc._id.a, '$."$date"'), '$') AS BIGINT)) END END) AS DATE) AS stay_date,
  coalesce(doc.v.ir[1].v.sr.tid, doc.v.ir[1].v.er.tid) AS rate_push_transaction_id,
  coalesce(CASE json_type(doc.v.a) WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(doc.v.a, '$')), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})') THEN CAST(trim(json_extract_string(doc.v.a, '$')) AS TIMESTAMPTZ) END WHEN 'OBJECT' THEN CASE json_type(json_extract(doc.v.a, '$."$date"')) WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(json_extract(doc.v.a, '$."$date"'), '$')), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})') THEN CAST(trim(json_extract_string(json_extract(doc.v.a, '$."$date"'), '$')) AS TIMESTAMPTZ) END WHEN 'BIGINT' THEN epoch_ms(CAST(json_extract_string(json_extract(doc.v.a, '$."$date"'), '$') AS BIGINT)) WHEN 'UBIGINT' THEN epoch_ms(CAST(json_extract_string(json_extract(doc.v.a, '$."$date"'), '$') AS BIGINT)) END END, CASE json_type(doc._id.a) WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(doc._id.a, '$')), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})') THEN CAST(trim(json_extract_string(doc._id.a, '$')) AS TIMESTAMPTZ) END WHEN 'OBJECT' THEN CASE json_type(json_extract(doc._id.a, '$."$date"')) WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(json_extract(doc._id.a, '$."$date"'), '$')), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})') THEN CAST(trim(json_extract_string(json_extract(doc._id.a, '$."$date"'), '$')) AS TIMESTAMPTZ) END WHEN 'BIGINT' THEN epoch_ms(CAST(json_extract_string(json_extract(doc._id.a, '$."$date"'), '$') AS BIGINT)) WHEN 'UBIGINT' THEN epoch_ms(CAST(json_extract_string(json_extract(doc._id.a, '$."$date"'), '$') AS BIGINT)) END END) AS modified_timestamp,
  CAST(NULL AS VARCHAR) AS manually_published_by,
  CAST(NULL AS VARCHAR) AS rate_publish_reason,
  coalesce(doc.v.ir[1].v.sr.ri, doc.v.ir[1].v.er.ri) AS target_id,
  list_concat(coalesce(flatten(list_transform(list_filter(doc.v.ir, lambda x: x.v.sr.ir IS NOT NULL), lambda x: list_transform(x.v.sr.ir, lambda c: c.rc))), CAST([] AS VARCHAR[])), coalesce(flatten(list_transform(list_filter(doc.v.ir, lambda x: x.v.er.ir IS NOT NULL), lambda x: list_transform(x.v.er.ir, lambda c: c.rc))), CAST([] AS VARCHAR[]))) AS rate_codes,
  coalesce(doc.v.ir[1].v.sr.pid, doc.v.ir[1].v.er.pid) AS room_type_id,
  CAST(0.0 AS DOUBLE) AS prev_published_rate,
  CAST(0.0 AS DOUBLE) AS prev_published_rate_sent,
  coalesce(CASE WHEN json_type(doc.v.ir[1].v.sr.ur.r.v) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(doc.v.ir[1].v.sr.ur.r.v, '$') AS DOUBLE) WHEN json_type(doc.v.ir[1].v.sr.ur.r.v) = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(doc.v.ir[1].v.sr.ur.r.v, '$')), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(json_extract_string(doc.v.ir[1].v.sr.ur.r.v, '$')) AS DOUBLE) END WHEN json_type(doc.v.ir[1].v.sr.ur.r.v) = 'OBJECT' THEN CASE WHEN regexp_full_match(trim(json_extract_string(json_extract(doc.v.ir[1].v.sr.ur.r.v, '$."$numberDecimal"'), '$')), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(json_extract_string(json_extract(doc.v.ir[1].v.sr.ur.r.v, '$."$numberDecimal"'), '$')) AS DOUBLE) END END, CASE WHEN json_type(doc.v.ir[1].v.er.ur.r.v) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(doc.v.ir[1].v.er.ur.r.v, '$') AS DOUBLE) WHEN json_type(doc.v.ir[1].v.er.ur.r.v) = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(doc.v.ir[1].v.er.ur.r.v, '$')), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(json_extract_string(doc.v.ir[1].v.er.ur.r.v, '$')) AS DOUBLE) END WHEN json_type(doc.v.ir[1].v.er.ur.r.v) = 'OBJECT' THEN CASE WHEN regexp_full_match(trim(json_extract_string(json_extract(doc.v.ir[1].v.er.ur.r.v, '$."$numberDecimal"'), '$')), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(json_extract_string(json_extract(doc.v.ir[1].v.er.ur.r.v, '$."$numberDecimal"'), '$')) AS DOUBLE) END END) AS new_published_rate,
  CAST(0.0 AS DOUBLE) AS new_published_rate_sent,
  coalesce(doc.v.ir[1].v.sr.ur.r.c, doc.v.ir[1].v.er.ur.r.c) AS hotel_currency_code,
  coalesce(doc.v.ir[1].v.sr.ur.r.c, doc.v.ir[1].v.er.ur.r.c) AS rate_sent_currency_code,
  CAST(NULL AS VARCHAR) AS optimization_time,
  CAST(NULL AS VARCHAR) AS optimization_type,
  doc._id.k AS source_key
FROM d
