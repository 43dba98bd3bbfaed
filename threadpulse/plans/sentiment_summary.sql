-- Headline figures per registered community.
WITH p AS (SELECT subreddit_name, count(*) AS n_posts FROM posts GROUP BY 1),
l AS (
  SELECT p.subreddit_name, count(*) AS n,
         count(*) FILTER (WHERE c.pred_label = 'positive') AS np,
         count(*) FILTER (WHERE c.pred_label = 'negative') AS nn
  FROM comments c JOIN posts p ON p.post_id = c.post_id
  WHERE c.pred_label IS NOT NULL GROUP BY 1
)
SELECT lower(s.name) AS subreddit_name, coalesce(p.n_posts, 0) AS n_posts,
       coalesce(l.n, 0) AS n_labelled,
       CASE WHEN coalesce(l.n, 0) > 0 THEN 100.0 * l.np / l.n ELSE 0.0 END AS pct_positive,
       CASE WHEN coalesce(l.n, 0) > 0 THEN 100.0 * l.nn / l.n ELSE 0.0 END AS pct_negative
FROM communities s
LEFT JOIN p ON p.subreddit_name = lower(s.name)
LEFT JOIN l ON l.subreddit_name = lower(s.name)
