SELECT _id.k AS source_key,
       CAST(count(DISTINCT {'i': _id, 'v': v}) AS BIGINT) AS versions,
       min(coalesce(v.a, _id.a)) AS first_modified,
       max(coalesce(v.a, _id.a)) AS last_modified,
       CAST(count(DISTINCT CAST(coalesce(v.ir[1].v.sr.ur.r.v, v.ir[1].v.er.ur.r.v) AS DOUBLE)) AS BIGINT) AS rates_seen
FROM rate_push_docs WHERE _id.k IS NOT NULL GROUP BY 1
HAVING count(DISTINCT {'i': _id, 'v': v}) >= 2
