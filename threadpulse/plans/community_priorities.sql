-- Tiers recomputed from post counts relative to the busiest community.
WITH n AS (
  SELECT s.name, s.priority AS old_priority,
         (SELECT count(*) FROM posts p WHERE p.subreddit_name = lower(s.name)) AS post_count
  FROM communities s
), m AS (SELECT max(post_count) AS busiest FROM n WHERE post_count > 0)
SELECT name, post_count,
       CASE WHEN post_count = 0 THEN old_priority
            WHEN post_count < 10 THEN 0
            WHEN post_count < 0.5 * busiest THEN 1
            ELSE 2 END AS priority,
       old_priority
FROM n, m
