-- Per hour, the five cities whose post count grew most since the previous hour.
WITH cities AS (
  SELECT created_at, CASE WHEN regexp_full_match(loc, '[a-zA-Z0-9]+') THEN loc ELSE 'Unknown' END AS city FROM (SELECT created_at, CASE WHEN place IS NOT NULL THEN place.full_name WHEN "user" IS NOT NULL THEN "user".location END AS loc FROM posts)
),
hourly AS (
  SELECT (epoch_us(created_at) // 3600000000) * 3600000000 AS h, city, count(*) AS n FROM cities GROUP BY ALL
),
growth AS (
  SELECT a.h, a.city, a.n, coalesce(b.n, 0) AS previous_n, a.n - coalesce(b.n, 0) AS growth
  FROM hourly a LEFT JOIN hourly b ON b.city = a.city AND b.h = a.h - 3600000000
)
SELECT make_timestamp(h) AS window_start, make_timestamp(h + 3600000000) AS window_end, rank, city, n,
       previous_n, growth FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY h ORDER BY growth DESC, city) AS INTEGER) AS rank FROM growth)
WHERE rank <= 5
