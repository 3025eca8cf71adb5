WITH tagged AS (
  SELECT r.range_id FROM rate_push_docs d LEFT JOIN load_ranges r ON d._id.a >= r.range_start AND d._id.a < r.range_end)
SELECT r.range_id, r.range_start, r.range_end, CAST(count(t.range_id) AS BIGINT) AS rows_loaded
FROM load_ranges r LEFT JOIN tagged t ON t.range_id = r.range_id GROUP BY 1, 2, 3
UNION ALL
SELECT NULL, NULL, NULL, CAST(count(*) AS BIGINT) FROM tagged WHERE range_id IS NULL
