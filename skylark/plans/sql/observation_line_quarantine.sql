-- Reading lines without a finite decimal second field.
WITH obs_fields AS (
  SELECT source, line_no, line, string_split_regex(line, '[ \t\r]+') AS f FROM observation_lines
),
obs AS (
  SELECT source, line_no, f[1] AS label, CAST(f[2] AS DOUBLE) AS value FROM obs_fields
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(CAST(f[2] AS DOUBLE))
)
SELECT source, line_no, line FROM observation_lines o
WHERE NOT EXISTS (SELECT 1 FROM obs v WHERE v.source = o.source AND v.line_no = o.line_no)
