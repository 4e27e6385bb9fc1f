-- Largest difference between each source's distribution function and that of all other sources.
WITH vals AS (
  SELECT source, try_cast(v AS BIGINT) AS value
  FROM (SELECT source, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS v FROM number_lines)
  WHERE regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL
),
sizes AS (SELECT source, count(*) AS n, (SELECT count(*) FROM vals) - count(*) AS others_n FROM vals GROUP BY source),
grid AS (
  SELECT s.source, s.n, s.others_n, x.value, x.total, coalesce(o.own, 0) AS own
  FROM sizes s
  CROSS JOIN (SELECT value, count(*) AS total FROM vals GROUP BY value) x
  LEFT JOIN (SELECT source, value, count(*) AS own FROM vals GROUP BY ALL) o ON o.source = s.source AND o.value = x.value
),
shares AS (
  SELECT source, n, others_n, sum(own) OVER w / n AS mine, (sum(total) OVER w - sum(own) OVER w) / nullif(others_n, 0) AS theirs
  FROM grid WINDOW w AS (PARTITION BY source ORDER BY value)
)
SELECT source, n, others_n, max(abs(mine - theirs)) AS distance FROM shares GROUP BY ALL
