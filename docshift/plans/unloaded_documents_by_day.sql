SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_day, CAST(count(*) AS BIGINT) AS documents,
       CAST(count(*) FILTER (WHERE _id.k IS NULL OR _id.k NOT IN (SELECT source_key FROM rate_changes WHERE source_key IS NOT NULL)) AS BIGINT) AS unloaded
FROM rate_push_docs GROUP BY 1
