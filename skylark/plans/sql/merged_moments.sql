-- Statistics of all integer files pooled.
WITH ints AS (
  SELECT source, line_no, CAST(t AS BIGINT) AS value FROM (
    SELECT source, line_no, trim(line, ' ' || chr(9) || chr(13)) AS t FROM number_lines)
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
)
SELECT count(*) AS n, CAST(sum(CAST(value AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS sum,
       min(value) AS min, max(value) AS max,
       CAST(CAST(max(value) AS DECIMAL(38,0)) - CAST(min(value) AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS range,
       CAST(sum(CAST(value AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS mean,
       var_samp(CAST(value AS DOUBLE)) AS variance, stddev_samp(CAST(value AS DOUBLE)) AS stddev
FROM ints
