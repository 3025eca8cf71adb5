WITH raw AS (
  SELECT v.h AS raw, CASE WHEN starts_with(v.h, 'ho') THEN substr(v.h, 3) ELSE v.h END AS hotel_id, count(*) AS n
  FROM rate_push_docs WHERE v.h IS NOT NULL GROUP BY 1, 2)
SELECT hotel_id, list_sort(list(raw)) AS raw_values, CAST(sum(n) AS BIGINT) AS documents
FROM raw GROUP BY hotel_id HAVING count(*) >= 2
