-- Eight-line basic report per integer file.
WITH ints AS (
  SELECT source, line_no, CAST(t AS BIGINT) AS value FROM (
    SELECT source, line_no, trim(line, ' ' || chr(9) || chr(13)) AS t FROM number_lines)
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
s AS (
  SELECT source, count(*) AS n, max(value) AS mx, min(value) AS mn, sum(CAST(value AS DECIMAL(38,0))) AS sm,
         var_samp(CAST(value AS DOUBLE)) AS v, stddev_samp(CAST(value AS DOUBLE)) AS sd
  FROM ints GROUP BY source
)
SELECT source, position, metric, value FROM (
  SELECT source, unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS position,
         unnest(['count', 'max', 'min', 'sum', 'mean', 'variance', 'deviation', 'range']) AS metric,
         unnest([CAST(n AS DOUBLE), CAST(mx AS DOUBLE), CAST(mn AS DOUBLE), CAST(sm AS DOUBLE),
                 CAST(sm AS DOUBLE) / n, v, sd, CAST(mx AS DOUBLE) - CAST(mn AS DOUBLE)]) AS value
  FROM s)
