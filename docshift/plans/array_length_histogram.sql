SELECT CAST(len(v.ir) AS INTEGER) AS ir_length, CAST(count(*) AS BIGINT) AS count
FROM rate_push_docs GROUP BY 1 ORDER BY 1 NULLS FIRST
