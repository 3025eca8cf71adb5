SELECT CAST(count(*) AS BIGINT) AS row_count FROM rate_push_docs
