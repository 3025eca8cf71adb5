WITH per_doc AS (
  SELECT coalesce(len(list_filter(list_slice(v.ir, 2, len(v.ir)),
           lambda x: coalesce(x.v.sr.ur.r.v IS NOT NULL OR x.v.er.ur.r.v IS NOT NULL, false))), 0) AS n
  FROM rate_push_docs)
SELECT CAST(count(*) FILTER (WHERE n > 0) AS BIGINT) AS documents_affected, CAST(coalesce(sum(n), 0) AS BIGINT) AS items_dropped
FROM per_doc
