-- Location text a post is attributed to, unvalidated; null becomes 'Unknown'.
SELECT status_id, coalesce(CASE WHEN place IS NOT NULL THEN place.full_name WHEN "user" IS NOT NULL THEN "user".location END, 'Unknown') AS location FROM posts
