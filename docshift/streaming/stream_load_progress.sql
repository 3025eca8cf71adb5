-- Documents per UTC arrival day; a day is final once a document has arrived a whole day after its end.
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_day, CAST(count(*) AS BIGINT) AS rows,
    (SELECT max(timezone('UTC', arrived_at)) FROM rate_push_docs) >= CAST(timezone('UTC', arrived_at) AS DATE) + INTERVAL 2 DAY AS is_final
FROM rate_push_docs GROUP BY 1
