WITH g AS (
  SELECT 'hotel_id' AS column_name, CAST(hotel_id AS VARCHAR) AS v, hotel_id IS NULL AS is_null, count(*) AS n FROM rate_changes GROUP BY hotel_id
  UNION ALL
  SELECT 'stay_date' AS column_name, CAST(stay_date AS VARCHAR) AS v, stay_date IS NULL AS is_null, count(*) AS n FROM rate_changes GROUP BY stay_date
  UNION ALL
  SELECT 'source_key' AS column_name, CAST(source_key AS VARCHAR) AS v, source_key IS NULL AS is_null, count(*) AS n FROM rate_changes GROUP BY source_key
  UNION ALL
  SELECT 'target_id' AS column_name, CAST(target_id AS VARCHAR) AS v, target_id IS NULL AS is_null, count(*) AS n FROM rate_changes GROUP BY target_id
  UNION ALL
  SELECT 'room_type_id' AS column_name, CAST(room_type_id AS VARCHAR) AS v, room_type_id IS NULL AS is_null, count(*) AS n FROM rate_changes GROUP BY room_type_id
  UNION ALL
  SELECT 'hotel_currency_code' AS column_name, CAST(hotel_currency_code AS VARCHAR) AS v, hotel_currency_code IS NULL AS is_null, count(*) AS n FROM rate_changes GROUP BY hotel_currency_code
  UNION ALL
  SELECT 'rate_push_transaction_id' AS column_name, CAST(rate_push_transaction_id AS VARCHAR) AS v, rate_push_transaction_id IS NULL AS is_null, count(*) AS n FROM rate_changes GROUP BY rate_push_transaction_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY is_null, n DESC, v) AS r FROM g
)
SELECT column_name,
       CAST(count(*) FILTER (WHERE NOT is_null) AS BIGINT) AS distinct_values,
       CAST(sum(n) AS BIGINT) AS "rows",
       CAST(coalesce(sum(n) FILTER (WHERE is_null), 0) AS BIGINT) AS null_rows,
       max(v) FILTER (WHERE r = 1 AND NOT is_null) AS largest_group_value,
       CAST(max(n) FILTER (WHERE NOT is_null) AS BIGINT) AS largest_group_rows,
       max(n) FILTER (WHERE NOT is_null) / sum(n) AS largest_group_share
FROM ranked
GROUP BY column_name
