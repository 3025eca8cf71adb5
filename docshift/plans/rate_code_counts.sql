WITH e AS (SELECT id, unnest(rate_codes) AS rate_code FROM rate_changes)
SELECT rate_code, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT id) AS BIGINT) AS rows FROM e GROUP BY rate_code
