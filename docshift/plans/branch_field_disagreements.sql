SELECT 'transaction_id' AS field,
       CAST(count(*) FILTER (WHERE v.ir[1].v.sr.tid IS NOT NULL AND v.ir[1].v.er.tid IS NOT NULL) AS BIGINT) AS documents_with_both,
       CAST(count(*) FILTER (WHERE v.ir[1].v.sr.tid <> v.ir[1].v.er.tid) AS BIGINT) AS documents_disagreeing
FROM rate_push_docs
UNION ALL
SELECT 'channel',
       CAST(count(*) FILTER (WHERE v.ir[1].v.sr.ri IS NOT NULL AND v.ir[1].v.er.ri IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE v.ir[1].v.sr.ri <> v.ir[1].v.er.ri) AS BIGINT)
FROM rate_push_docs
UNION ALL
SELECT 'room_type',
       CAST(count(*) FILTER (WHERE v.ir[1].v.sr.pid IS NOT NULL AND v.ir[1].v.er.pid IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE v.ir[1].v.sr.pid <> v.ir[1].v.er.pid) AS BIGINT)
FROM rate_push_docs
UNION ALL
SELECT 'rate',
       CAST(count(*) FILTER (WHERE v.ir[1].v.sr.ur.r.v IS NOT NULL AND v.ir[1].v.er.ur.r.v IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE v.ir[1].v.sr.ur.r.v <> v.ir[1].v.er.ur.r.v) AS BIGINT)
FROM rate_push_docs
UNION ALL
SELECT 'currency',
       CAST(count(*) FILTER (WHERE v.ir[1].v.sr.ur.r.c IS NOT NULL AND v.ir[1].v.er.ur.r.c IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE v.ir[1].v.sr.ur.r.c <> v.ir[1].v.er.ur.r.c) AS BIGINT)
FROM rate_push_docs
