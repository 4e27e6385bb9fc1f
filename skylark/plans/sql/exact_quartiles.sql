-- Quartiles of all integer values pooled, rank h = p(n+1) clamped to [1, n].
WITH ints AS (
  SELECT source, line_no, CAST(t AS BIGINT) AS value FROM (
    SELECT source, line_no, trim(line, ' ' || chr(9) || chr(13)) AS t FROM number_lines)
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
vals AS (SELECT 0 AS g, value FROM ints),
ps AS (SELECT unnest([0.25, 0.5, 0.75]) AS p),
ranked AS (
  SELECT  value, row_number() OVER (PARTITION BY g ORDER BY value) AS r, count(*) OVER (PARTITION BY g) AS n
  FROM vals
),
targets AS (
  SELECT DISTINCT  p, n, least(greatest(CAST(p AS DECIMAL(20,10)) * (n + 1), 1), n) AS h FROM ranked CROSS JOIN ps
)
SELECT  t.p, CAST(lo.value AS DOUBLE) + CAST(t.h - floor(t.h) AS DOUBLE) * (CAST(hi.value AS DOUBLE) - CAST(lo.value AS DOUBLE)) AS value
FROM targets t
JOIN ranked lo ON lo.r = floor(t.h) 
JOIN ranked hi ON hi.r = ceil(t.h) 
