SELECT id,
  CASE WHEN rate_codes IS NULL THEN NULL
       ELSE '{' || array_to_string(list_transform(rate_codes, lambda x: coalesce(x, 'None')), ',') || '}' END AS rate_codes_text,
  CASE WHEN rate_codes IS NULL THEN NULL
       ELSE '{' || array_to_string(list_transform(rate_codes, lambda x: CASE WHEN x IS NULL THEN 'NULL'
            ELSE '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"' END), ',') || '}' END AS rate_codes_quoted
FROM rate_changes
