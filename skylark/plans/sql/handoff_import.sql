-- Valid 'term@doc<TAB>n[/total]' lines as typed rows.
WITH parts AS (
  SELECT file, line_no, line, strpos(line, chr(9)) AS tab FROM handoff_lines
),
kv AS (
  SELECT file, line_no, substr(line, 1, tab - 1) AS key, substr(line, tab + 1) AS value
  FROM parts WHERE tab > 0
),
split AS (
  SELECT file, line_no,
         regexp_extract(key, '^(?s)(.*)@([^@]*)$', 1) AS term,
         regexp_extract(key, '^(?s)(.*)@([^@]*)$', 2) AS doc_id,
         regexp_matches(key, '@') AS has_at,
         regexp_full_match(value, '[0-9]+(/[0-9]+)?') AS value_ok,
         TRY_CAST(regexp_extract(value, '^([0-9]+)', 1) AS BIGINT) AS n,
         CASE WHEN strpos(value, '/') > 0 THEN TRY_CAST(regexp_extract(value, '/([0-9]+)$', 1) AS BIGINT) END AS total,
         strpos(value, '/') > 0 AS has_total
  FROM kv
)
SELECT file, line_no, term, doc_id, n, total FROM split
WHERE has_at AND term <> '' AND doc_id <> '' AND value_ok AND n IS NOT NULL AND n >= 1
  AND (NOT has_total OR (total IS NOT NULL AND total >= n))
