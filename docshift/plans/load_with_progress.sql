SELECT CAST(count(*) AS BIGINT) AS rows_loaded FROM rate_push_docs
