-- Whitespace tokens of every post with their 1-based position.
SELECT status_id, CAST(pos AS INTEGER) AS position, token FROM (
  SELECT status_id, unnest(generate_series(1, len(toks))) AS pos, unnest(toks) AS token
  FROM (SELECT status_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS toks FROM posts))
