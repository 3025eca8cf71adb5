WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE hotel_id IS NULL) AS h, count(*) FILTER (WHERE stay_date IS NULL) AS d,
  count(*) FILTER (WHERE rate_push_transaction_id IS NULL) AS x, count(*) FILTER (WHERE new_published_rate IS NULL) AS r
  FROM rate_changes)
SELECT field, CAST(null_count AS BIGINT) AS null_count,
       CASE WHEN n = 0 THEN 0.0 ELSE null_count * 100.0 / n END AS null_percentage
FROM (SELECT 1 AS pos, 'hotel_id' AS field, h AS null_count, n FROM t UNION ALL
      SELECT 2, 'stay_date', d, n FROM t UNION ALL
      SELECT 3, 'rate_push_transaction_id', x, n FROM t UNION ALL
      SELECT 4, 'new_published_rate', r, n FROM t)
ORDER BY pos
