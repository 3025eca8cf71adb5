-- One spelling per code and column: the commonest, on a tie the first; hotel ids as bare digits where they have any.
WITH target_id_codes AS (
  SELECT lower(s) AS code, s AS chosen FROM (SELECT regexp_replace(target_id, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM rate_changes) WHERE s IS NOT NULL
  GROUP BY s QUALIFY row_number() OVER (PARTITION BY lower(s) ORDER BY count(*) DESC, s) = 1
),
room_type_id_codes AS (
  SELECT lower(s) AS code, s AS chosen FROM (SELECT regexp_replace(room_type_id, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM rate_changes) WHERE s IS NOT NULL
  GROUP BY s QUALIFY row_number() OVER (PARTITION BY lower(s) ORDER BY count(*) DESC, s) = 1
),
hotel_currency_code_codes AS (
  SELECT lower(s) AS code, s AS chosen FROM (SELECT regexp_replace(hotel_currency_code, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM rate_changes) WHERE s IS NOT NULL
  GROUP BY s QUALIFY row_number() OVER (PARTITION BY lower(s) ORDER BY count(*) DESC, s) = 1
),
rate_sent_currency_code_codes AS (
  SELECT lower(s) AS code, s AS chosen FROM (SELECT regexp_replace(rate_sent_currency_code, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM rate_changes) WHERE s IS NOT NULL
  GROUP BY s QUALIFY row_number() OVER (PARTITION BY lower(s) ORDER BY count(*) DESC, s) = 1
),
hotels AS (SELECT id, regexp_replace(regexp_replace(regexp_replace(hotel_id, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^(?i:ho)*', ''), '^-', '') AS digits FROM rate_changes)
SELECT t.id, CASE WHEN regexp_full_match(h.digits, '[0-9]+') THEN h.digits ELSE t.hotel_id END AS hotel_id,
  c0.chosen AS target_id, c1.chosen AS room_type_id, c2.chosen AS hotel_currency_code, c3.chosen AS rate_sent_currency_code
FROM rate_changes t JOIN hotels h ON t.id = h.id
LEFT JOIN target_id_codes c0 ON lower(regexp_replace(t.target_id, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = c0.code
LEFT JOIN room_type_id_codes c1 ON lower(regexp_replace(t.room_type_id, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = c1.code
LEFT JOIN hotel_currency_code_codes c2 ON lower(regexp_replace(t.hotel_currency_code, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = c2.code
LEFT JOIN rate_sent_currency_code_codes c3 ON lower(regexp_replace(t.rate_sent_currency_code, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = c3.code
