SELECT CAST(timezone('UTC', _id.a) AS DATE) AS stay_date, CAST(count(*) AS BIGINT) AS row_count FROM rate_push_docs GROUP BY 1
