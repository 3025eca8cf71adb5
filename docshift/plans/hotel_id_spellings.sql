-- Documents and distinct raw hotel ids per spelling pattern.
WITH r AS (SELECT v.h AS raw, count(*) AS n FROM rate_push_docs GROUP BY 1),
c AS (
  SELECT n, CASE
    WHEN raw IS NULL THEN 'null'
    WHEN regexp_matches(raw, '^ | $') THEN 'surrounding_space'
    WHEN regexp_full_match(raw, 'ho[0-9]+') THEN 'prefixed'
    WHEN regexp_full_match(raw, '[0-9]+') THEN 'bare_digits'
    WHEN regexp_full_match(raw, 'hoho[0-9]+') THEN 'doubled_prefix'
    WHEN regexp_full_match(raw, '(HO|Ho|hO)[0-9]+') THEN 'prefix_other_case'
    WHEN raw = '' THEN 'empty'
    ELSE 'other' END AS pattern
  FROM r)
SELECT pattern, CAST(sum(n) AS BIGINT) AS documents, CAST(count(*) AS BIGINT) AS distinct_values FROM c GROUP BY pattern
