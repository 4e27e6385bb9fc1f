-- Quartiles of each reading log, rank h = p(n+1) clamped to [1, n].
WITH obs_fields AS (
  SELECT source, line_no, line, string_split_regex(line, '[ \t\r]+') AS f FROM observation_lines
),
obs AS (
  SELECT source, line_no, f[1] AS label, CAST(f[2] AS DOUBLE) AS value FROM obs_fields
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(CAST(f[2] AS DOUBLE))
),
vals AS (SELECT source, value FROM obs),
ps AS (SELECT unnest([0.25, 0.5, 0.75]) AS p),
ranked AS (
  SELECT source, value, row_number() OVER (PARTITION BY source ORDER BY value) AS r, count(*) OVER (PARTITION BY source) AS n
  FROM vals
),
targets AS (
  SELECT DISTINCT source, p, n, least(greatest(CAST(p AS DECIMAL(20,10)) * (n + 1), 1), n) AS h FROM ranked CROSS JOIN ps
)
SELECT t.source, t.p, CAST(lo.value AS DOUBLE) + CAST(t.h - floor(t.h) AS DOUBLE) * (CAST(hi.value AS DOUBLE) - CAST(lo.value AS DOUBLE)) AS value
FROM targets t
JOIN ranked lo ON lo.r = floor(t.h) AND lo.source = t.source
JOIN ranked hi ON hi.r = ceil(t.h) AND hi.source = t.source
