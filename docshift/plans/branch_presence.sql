SELECT CAST(count(*) FILTER (WHERE v.ir[1].v.sr IS NOT NULL) AS BIGINT) AS has_sr,
       CAST(count(*) FILTER (WHERE v.ir[1].v.er IS NOT NULL) AS BIGINT) AS has_er
FROM rate_push_docs
