-- Mergeable summary of each integer file.
WITH ints AS (
  SELECT source, line_no, CAST(t AS BIGINT) AS value FROM (
    SELECT source, line_no, trim(line, ' ' || chr(9) || chr(13)) AS t FROM number_lines)
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
)
SELECT source, count(*) AS n, min(value) AS min, max(value) AS max,
       CAST(sum(CAST(value AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS sum,
       CAST(sum(CAST(value AS DECIMAL(38,0)) * CAST(value AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS sum_sq,
       var_pop(CAST(value AS DOUBLE)) * count(*) AS m2
FROM ints GROUP BY source
