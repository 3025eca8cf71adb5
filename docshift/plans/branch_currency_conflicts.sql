SELECT v.ir[1].v.sr.ur.r.c AS sr_currency, v.ir[1].v.er.ur.r.c AS er_currency, CAST(count(*) AS BIGINT) AS documents
FROM rate_push_docs
WHERE v.ir[1].v.sr.ur.r.c IS NOT NULL AND v.ir[1].v.er.ur.r.c IS NOT NULL AND v.ir[1].v.sr.ur.r.c <> v.ir[1].v.er.ur.r.c
GROUP BY 1, 2
