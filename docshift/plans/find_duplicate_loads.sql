SELECT source_key, CAST(count(*) AS BIGINT) AS copies FROM rate_changes WHERE source_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1
