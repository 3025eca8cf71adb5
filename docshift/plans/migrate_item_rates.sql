-- One row per present branch of every result item, with the branch's own values.
WITH items AS (
  SELECT _id, v, unnest(v.ir) AS item, generate_subscripts(v.ir, 1) - 1 AS item_pos FROM rate_push_docs
),
branches AS (
  SELECT _id, v, item_pos, 'sr' AS branch, item.v.sr AS b FROM items
  UNION ALL
  SELECT _id, v, item_pos, 'er' AS branch, item.v.er AS b FROM items
)
SELECT _id.k AS source_key, CASE WHEN starts_with(v.h, 'ho') THEN substr(v.h, 3) ELSE v.h END AS hotel_id,
  CAST(timezone('UTC', _id.a) AS DATE) AS stay_date, coalesce(v.a, _id.a) AS modified_timestamp,
  item_pos, branch, b.tid AS rate_push_transaction_id, b.ri AS target_id, b.pid AS room_type_id,
  b.ur.r.v AS new_published_rate, b.ur.r.c AS hotel_currency_code,
  coalesce(list_transform(b.ir, lambda c: c.rc), CAST([] AS VARCHAR[])) AS rate_codes
FROM branches WHERE b IS NOT NULL
