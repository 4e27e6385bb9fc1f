-- Posts with a whitespace token equal (ignoring case) to a keyword of the 'weather' list.
WITH kw AS (SELECT DISTINCT lower(trim(keyword)) AS keyword FROM track_terms WHERE list_name = 'weather'),
matching AS (
  SELECT p.* FROM posts p
  WHERE (SELECT count(*) FROM kw) = 0
     OR len(list_intersect(regexp_extract_all(lower(p.text), '[^ \t\n\r\f]+'), (SELECT list(keyword) FROM kw))) > 0
)
SELECT status_id, created_at, text FROM matching
