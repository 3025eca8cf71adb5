SELECT CAST(count(*) FILTER (WHERE coalesce(len(rate_codes), 0) > 0) AS BIGINT) AS with_rate_codes,
       CAST(count(*) FILTER (WHERE coalesce(len(rate_codes), 0) = 0) AS BIGINT) AS without_rate_codes
FROM rate_changes
