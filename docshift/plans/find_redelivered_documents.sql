SELECT _id.k AS source_key, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT {'i': _id, 'v': v}) AS BIGINT) AS versions
FROM rate_push_docs WHERE _id.k IS NOT NULL GROUP BY 1 HAVING count(*) > 1
