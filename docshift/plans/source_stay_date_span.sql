SELECT min(d) AS min_date, max(d) AS max_date, CAST(count(DISTINCT d) AS BIGINT) AS unique_dates
FROM (SELECT CAST(timezone('UTC', _id.a) AS DATE) AS d FROM rate_push_docs)
