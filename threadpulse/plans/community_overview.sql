-- One dashboard row per registered community.
WITH p AS (
  SELECT subreddit_name, count(*) AS n_posts,
         count(DISTINCT fetch_type) FILTER (WHERE fetch_type IN ('rising', 'hot', 'controversial', 'top')) AS n_types
  FROM posts GROUP BY 1),
c AS (
  SELECT p.subreddit_name, count(*) AS n_comments,
         count(*) FILTER (WHERE c.pred_label IS NOT NULL) AS n_labelled,
         count(*) FILTER (WHERE c.pred_label IS NULL) AS n_pending,
         count(*) FILTER (WHERE c.pred_label = 'positive') AS np,
         count(*) FILTER (WHERE c.pred_label = 'negative') AS nn,
         max(c.created_utc) AS last_comment_utc
  FROM comments c JOIN posts p ON p.post_id = c.post_id GROUP BY 1)
SELECT s.name, lower(s.name) AS subreddit_name, s.priority,
       coalesce(p.n_posts, 0) AS n_posts, coalesce(c.n_comments, 0) AS n_comments,
       coalesce(c.n_labelled, 0) AS n_labelled, coalesce(c.n_pending, 0) AS n_pending,
       CASE WHEN coalesce(c.n_labelled, 0) > 0 THEN 100.0 * c.np / c.n_labelled ELSE 0.0 END AS pct_positive,
       CASE WHEN coalesce(c.n_labelled, 0) > 0 THEN 100.0 * c.nn / c.n_labelled ELSE 0.0 END AS pct_negative,
       CAST(4 - coalesce(p.n_types, 0) AS INTEGER) AS n_missing_types,
       c.last_comment_utc
FROM communities s
LEFT JOIN p ON p.subreddit_name = lower(s.name)
LEFT JOIN c ON c.subreddit_name = lower(s.name)
