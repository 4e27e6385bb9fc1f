-- Top-20 entries of the live leaderboard (posts at most 10 s late) that late posts change.
WITH cities AS (
  SELECT created_at, received_at - created_at <= INTERVAL 10 SECOND AS in_time,
    CASE WHEN regexp_full_match(loc, '[a-zA-Z0-9]+') THEN loc ELSE 'Unknown' END AS city
  FROM (SELECT *, CASE WHEN place IS NOT NULL THEN place.full_name WHEN "user" IS NOT NULL THEN "user".location END AS loc FROM posts)
),
counts AS (
  SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, city,
    count(*) FILTER (in_time) AS live_n, count(*) AS final_n
  FROM (SELECT (epoch_us(created_at) // 2000000 - i) * 2000000 AS ws, city, in_time FROM cities CROSS JOIN range(5) t(i))
  GROUP BY ALL
),
ranked AS (
  SELECT window_start, window_end, city, live_n,
    CASE WHEN live_n > 0 THEN CAST(row_number() OVER (PARTITION BY window_start ORDER BY live_n DESC, city) AS INTEGER) END AS live_rank,
    final_n, CAST(row_number() OVER (PARTITION BY window_start ORDER BY final_n DESC, city) AS INTEGER) AS final_rank
  FROM counts
)
SELECT * FROM ranked
WHERE least(live_rank, final_rank) <= 20 AND (live_n <> final_n OR live_rank IS DISTINCT FROM final_rank)
