-- Count, extremes, sum, sum of squares, mean and variance of all readings pooled.
WITH obs_fields AS (
  SELECT source, line_no, line, string_split_regex(line, '[ \t\r]+') AS f FROM observation_lines
),
obs AS (
  SELECT source, line_no, f[1] AS label, CAST(f[2] AS DOUBLE) AS value FROM obs_fields
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(CAST(f[2] AS DOUBLE))
)
SELECT position, metric, value FROM (
  SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS position,
         unnest(['count', 'max', 'min', 'sum', 'sum_sq', 'mean', 'variance']) AS metric,
         unnest([CAST(count(*) AS DOUBLE), max(value), min(value), sum(value), sum(value * value),
                 avg(value), var_samp(value)]) AS value
  FROM obs)
