WITH t AS (SELECT _id.k AS source_key, coalesce(v.ir[1].v.sr.tid, v.ir[1].v.er.tid) AS transaction_id FROM rate_push_docs)
SELECT source_key, transaction_id,
       CAST(timezone('UTC', to_timestamp(CAST(('0x' || substr(transaction_id, 1, 8)) AS BIGINT))) AS DATE) AS created_date
FROM t WHERE regexp_full_match(transaction_id, '[0-9a-fA-F]{24}')
