-- Valid integer lines: optional sign and ASCII digits after trimming space, tab and CR; 64-bit.
WITH ints AS (
  SELECT source, line_no, CAST(t AS BIGINT) AS value FROM (
    SELECT source, line_no, trim(line, ' ' || chr(9) || chr(13)) AS t FROM number_lines)
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
)
SELECT source, line_no, value FROM ints
