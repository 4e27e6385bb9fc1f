-- Integer lines that are not exactly one 64-bit integer.
WITH ints AS (
  SELECT source, line_no, CAST(t AS BIGINT) AS value FROM (
    SELECT source, line_no, trim(line, ' ' || chr(9) || chr(13)) AS t FROM number_lines)
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
)
SELECT source, line_no, line FROM number_lines n
WHERE NOT EXISTS (SELECT 1 FROM ints i WHERE i.source = n.source AND i.line_no = n.line_no)
