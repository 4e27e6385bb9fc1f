-- One message per window with the number of posts in it.
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) || ' is the total number of tweets analyzed' AS message
FROM (SELECT (epoch_us(created_at) // 2000000 - i) * 2000000 AS ws FROM posts CROSS JOIN range(5) t(i))
GROUP BY ws
