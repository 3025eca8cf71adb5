SELECT avg(new_published_rate) AS avg_rate, min(new_published_rate) AS min_rate, max(new_published_rate) AS max_rate,
       CAST(count(*) FILTER (WHERE new_published_rate > 0) AS BIGINT) AS positive_rates
FROM rate_changes WHERE new_published_rate IS NOT NULL
