-- Mergeable summary of each reading log.
WITH obs_fields AS (
  SELECT source, line_no, line, string_split_regex(line, '[ \t\r]+') AS f FROM observation_lines
),
obs AS (
  SELECT source, line_no, f[1] AS label, CAST(f[2] AS DOUBLE) AS value FROM obs_fields
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(CAST(f[2] AS DOUBLE))
)
SELECT source, count(*) AS n, min(value) AS min, max(value) AS max, sum(value) AS sum,
       sum(value * value) AS sum_sq, var_pop(value) * count(*) AS m2
FROM obs GROUP BY source
