-- The spellings of each place, with the most used one as its name.
WITH counts AS (
  SELECT location, count(*) AS n
  FROM (SELECT CASE WHEN place IS NOT NULL THEN place.full_name WHEN "user" IS NOT NULL THEN "user".location END AS location FROM posts)
  WHERE location IS NOT NULL GROUP BY location
),
spellings AS (
  SELECT *, regexp_replace(lower(location), '[^\p{L}\p{Nd}\p{M}]|[\x{FE00}-\x{FE0F}]', '', 'g') AS key FROM counts
)
SELECT location, first_value(location) OVER (PARTITION BY key ORDER BY n DESC, location) AS name, n,
  CAST(sum(n) OVER (PARTITION BY key) AS BIGINT) AS place_n
FROM spellings WHERE key <> ''
