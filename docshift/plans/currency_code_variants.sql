-- Target currency codes grouped by upper-case trimmed form, with raw variants and row counts.
WITH r AS (SELECT hotel_currency_code AS raw, count(*) AS n FROM rate_changes WHERE hotel_currency_code IS NOT NULL GROUP BY 1)
SELECT upper(trim(raw)) AS canonical_code, list_sort(list(raw)) AS variants, CAST(sum(n) AS BIGINT) AS rows,
       regexp_full_match(upper(trim(raw)), '[A-Z]{3}') AS iso_like
FROM r GROUP BY upper(trim(raw)), regexp_full_match(upper(trim(raw)), '[A-Z]{3}')
