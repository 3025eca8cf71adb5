-- Key paths in the JSON export that the declared document schema does not know, with the lines holding each.
WITH RECURSIVE declared(path) AS (
  -- Paths of the declared document schema (_id and v).
  VALUES ('_id'), ('_id.k'), ('_id.a'), ('v'), ('v.h'), ('v.a'), ('v.ir'), ('v.ir[].v'),
         ('v.ir[].v.sr'), ('v.ir[].v.sr.tid'), ('v.ir[].v.sr.ri'), ('v.ir[].v.sr.pid'), ('v.ir[].v.sr.ur'),
         ('v.ir[].v.sr.ur.r'), ('v.ir[].v.sr.ur.r.v'), ('v.ir[].v.sr.ur.r.c'), ('v.ir[].v.sr.ir'), ('v.ir[].v.sr.ir[].rc'),
         ('v.ir[].v.er'), ('v.ir[].v.er.tid'), ('v.ir[].v.er.ri'), ('v.ir[].v.er.pid'), ('v.ir[].v.er.ur'),
         ('v.ir[].v.er.ur.r'), ('v.ir[].v.er.ur.r.v'), ('v.ir[].v.er.ur.r.c'), ('v.ir[].v.er.ir'), ('v.ir[].v.er.ir[].rc')
),
objects AS (
  SELECT line_no, CAST(body AS JSON) AS doc
  FROM rate_push_json
  WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
),
walk(line_no, path, is_key, val) AS (
  SELECT line_no, '', false, doc FROM objects
  UNION ALL
  SELECT w.line_no,
         CASE WHEN json_type(w.val) = 'ARRAY' THEN w.path || '[]'
              WHEN w.path = '' THEN e.key
              ELSE w.path || '.' || e.key END,
         json_type(w.val) = 'OBJECT',
         e.value
  FROM walk w, json_each(w.val) e
  WHERE json_type(w.val) = 'ARRAY'
     OR (json_type(w.val) = 'OBJECT'
         AND NOT coalesce(list_bool_and(list_transform(json_keys(w.val), lambda k: starts_with(k, '$'))), false))
),
found AS (SELECT DISTINCT line_no, path FROM walk WHERE is_key)
SELECT path, count(*) AS lines
FROM found
WHERE path NOT IN (SELECT path FROM declared)
GROUP BY path
