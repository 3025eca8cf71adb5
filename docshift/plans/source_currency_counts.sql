SELECT v.ir[1].v.sr.ur.r.c AS currency, CAST(count(*) AS BIGINT) AS count
FROM rate_push_docs WHERE v.ir[1].v.sr.ur.r.c IS NOT NULL
GROUP BY 1 ORDER BY count DESC, currency
