WITH c AS (SELECT (SELECT count(*) FROM rate_push_docs) AS s, (SELECT count(*) FROM rate_changes) AS t)
SELECT CAST(s AS BIGINT) AS source_count, CAST(t AS BIGINT) AS target_count,
       CASE WHEN s = 0 THEN NULL ELSE t * 100.0 / s END AS transfer_percentage,
       CAST(greatest(s - t, 0) AS BIGINT) AS missing_count,
       CASE WHEN s = 0 THEN 'empty_source' WHEN t < s THEN 'missing' WHEN t = s THEN 'complete' ELSE 'surplus' END AS status
FROM c
