-- Posts per city per UTC clock hour.
WITH cities AS (
  SELECT created_at, CASE WHEN regexp_full_match(loc, '[a-zA-Z0-9]+') THEN loc ELSE 'Unknown' END AS city FROM (SELECT created_at, CASE WHEN place IS NOT NULL THEN place.full_name WHEN "user" IS NOT NULL THEN "user".location END AS loc FROM posts)
)
SELECT make_timestamp(h) AS window_start, make_timestamp(h + 3600000000) AS window_end, city, count(*) AS n
FROM (SELECT (epoch_us(created_at) // 3600000000) * 3600000000 AS h, city FROM cities)
GROUP BY ALL
