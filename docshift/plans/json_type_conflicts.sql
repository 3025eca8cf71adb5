-- Paths of the JSON export that hold values of several kinds, with the lines holding each kind.
WITH RECURSIVE walk(line_no, path, val) AS (
  SELECT line_no, '', CAST(body AS JSON)
  FROM rate_push_json
  WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
  UNION ALL
  SELECT w.line_no,
         CASE WHEN json_type(w.val) = 'ARRAY' THEN w.path || '[]' WHEN w.path = '' THEN e.key ELSE w.path || '.' || e.key END,
         e.value
  FROM walk w, json_each(w.val) e
  WHERE json_type(w.val) = 'ARRAY'
     OR (json_type(w.val) = 'OBJECT'
         AND NOT coalesce(list_bool_and(list_transform(json_keys(w.val), lambda k: starts_with(k, '$'))), false))
),
kinds AS (
  SELECT DISTINCT line_no, path,
    CASE WHEN json_type(val) = 'OBJECT' AND len(json_keys(val)) > 0
              AND list_bool_and(list_transform(json_keys(val), lambda k: starts_with(k, '$')))
           THEN array_to_string(list_sort(json_keys(val)), ',')
         WHEN json_type(val) = 'VARCHAR' THEN 'string'
         WHEN json_type(val) IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN lower(json_type(val))
         ELSE 'number' END AS kind
  FROM walk
  WHERE path <> '' AND json_type(val) <> 'NULL'
)
SELECT path, kind, count(*) AS lines
FROM kinds
GROUP BY path, kind
QUALIFY count(*) OVER (PARTITION BY path) > 1
