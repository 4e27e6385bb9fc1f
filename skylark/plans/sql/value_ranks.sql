-- Running count of values in ascending order per file.
WITH ints AS (
  SELECT source, line_no, CAST(t AS BIGINT) AS value FROM (
    SELECT source, line_no, trim(line, ' ' || chr(9) || chr(13)) AS t FROM number_lines)
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
)
SELECT source, value, n, CAST(sum(n) OVER (PARTITION BY source ORDER BY value) AS BIGINT) AS cum_n
FROM (SELECT source, value, count(*) AS n FROM ints GROUP BY source, value)
