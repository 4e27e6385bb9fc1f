-- Top 20 cities per 10 s window sliding by 2 s of arrival time.
WITH cities AS (
  SELECT received_at AS created_at, CASE WHEN regexp_full_match(loc, '[a-zA-Z0-9]+') THEN loc ELSE 'Unknown' END AS city FROM (SELECT received_at, CASE WHEN place IS NOT NULL THEN place.full_name WHEN "user" IS NOT NULL THEN "user".location END AS loc FROM posts)
),
counts AS (
  SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, city, count(*) AS n
  FROM (SELECT (epoch_us(created_at) // 2000000 - i) * 2000000 AS ws, city
        FROM cities CROSS JOIN range(5) t(i))
  GROUP BY ALL
)
SELECT window_start, window_end, rank, city, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, city) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 20
