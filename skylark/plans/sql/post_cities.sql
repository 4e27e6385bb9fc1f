-- City of every post: place name if the post has a place, else the author's location;
-- anything but plain ASCII letters and digits is 'Unknown'.
SELECT status_id, created_at, CASE WHEN regexp_full_match(loc, '[a-zA-Z0-9]+') THEN loc ELSE 'Unknown' END AS city
FROM (SELECT status_id, created_at, CASE WHEN place IS NOT NULL THEN place.full_name WHEN "user" IS NOT NULL THEN "user".location END AS loc FROM posts)
