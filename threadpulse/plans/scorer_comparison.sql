-- Stored labels against those of each comment's latest prediction.
WITH p AS (
  SELECT comment_id, arg_max(logits, seq) AS l FROM predictions WHERE logits IS NOT NULL GROUP BY 1
), n AS (
  SELECT comment_id, CASE WHEN l[1] >= l[2] AND l[1] >= l[3] THEN 'negative' WHEN l[2] >= l[3] THEN 'neutral'
                          ELSE 'positive' END AS new_label FROM p
), g AS (
  SELECT o.subreddit_name, c.pred_label AS old_label, n.new_label, count(*) AS n_comments
  FROM comments c JOIN posts o ON o.post_id = c.post_id JOIN n ON n.comment_id = c.comment_id
  WHERE c.pred_label IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, 100.0 * n_comments / sum(n_comments) OVER (PARTITION BY subreddit_name, old_label) AS percent FROM g
