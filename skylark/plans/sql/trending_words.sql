-- Ten most frequent whitespace tokens per UTC clock hour.
WITH counts AS (
  SELECT h, token, count(*) AS n FROM (
    SELECT (epoch_us(created_at) // 3600000000) * 3600000000 AS h,
           unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token
    FROM posts)
  GROUP BY h, token
)
SELECT make_timestamp(h) AS window_start, make_timestamp(h + 3600000000) AS window_end, rank, token, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY h ORDER BY n DESC, token) AS INTEGER) AS rank FROM counts)
WHERE rank <= 10
