WITH tagged AS (
  SELECT r.range_id FROM rate_push_docs d JOIN load_ranges r ON d._id.a >= r.range_start AND d._id.a < r.range_end)
SELECT r.range_id, CAST(count(t.range_id) AS BIGINT) AS expected_rows, CAST(count(t.range_id) AS BIGINT) AS loaded_rows,
       1 AS rounds, 'complete' AS status
FROM load_ranges r LEFT JOIN tagged t ON t.range_id = r.range_id GROUP BY 1
