-- Positive and negated negative counts of each community's five most-commented posts.
WITH f AS (
  SELECT p.subreddit_name, p.post_id, count(c.comment_id) AS num_comments,
         count(c.comment_id) FILTER (WHERE c.pred_label = 'positive') AS np,
         count(c.comment_id) FILTER (WHERE c.pred_label = 'negative') AS nn
  FROM posts p LEFT JOIN comments c ON c.post_id = p.post_id AND c.pred_label IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY subreddit_name ORDER BY num_comments DESC, post_id) AS INTEGER) AS rank
  FROM f
)
SELECT subreddit_name, rank, post_id, 'positive' AS sentiment, np AS count FROM r WHERE rank <= 5
UNION ALL
SELECT subreddit_name, rank, post_id, 'negative' AS sentiment, -nn AS count FROM r WHERE rank <= 5
