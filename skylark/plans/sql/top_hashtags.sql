-- Ten most used lower-cased hashtags per UTC clock hour.
WITH counts AS (
  SELECT h, hashtag, count(*) AS n FROM (
    SELECT h, lower(tok) AS hashtag FROM (
      SELECT (epoch_us(created_at) // 3600000000) * 3600000000 AS h,
             unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS tok
      FROM posts))
  WHERE regexp_full_match(hashtag, '#.+')
  GROUP BY h, hashtag
)
SELECT make_timestamp(h) AS window_start, make_timestamp(h + 3600000000) AS window_end, rank, hashtag, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY h ORDER BY n DESC, hashtag) AS INTEGER) AS rank FROM counts)
WHERE rank <= 10
