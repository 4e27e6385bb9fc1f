-- Valid integer lines and valid readings as one sample, tagged by origin.
WITH ints AS (
  SELECT source, line_no, CAST(t AS BIGINT) AS value FROM (
    SELECT source, line_no, trim(line, ' ' || chr(9) || chr(13)) AS t FROM number_lines)
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
), obs_fields AS (
  SELECT source, line_no, line, string_split_regex(line, '[ \t\r]+') AS f FROM observation_lines
),
obs AS (
  SELECT source, line_no, f[1] AS label, CAST(f[2] AS DOUBLE) AS value FROM obs_fields
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(CAST(f[2] AS DOUBLE))
)
SELECT 'number_lines' AS origin, source, line_no, CAST(value AS DOUBLE) AS value FROM ints
UNION ALL
SELECT 'observation_lines' AS origin, source, line_no, value FROM obs
