-- Each community's ten posts with the most labelled comments, ties by post id.
WITH f AS (
  SELECT p.subreddit_name, p.post_id, count(c.comment_id) AS num_comments
  FROM posts p LEFT JOIN comments c ON c.post_id = p.post_id AND c.pred_label IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT subreddit_name,
         CAST(row_number() OVER (PARTITION BY subreddit_name ORDER BY num_comments DESC, post_id) AS INTEGER) AS rank,
         post_id, num_comments
  FROM f
)
SELECT * FROM r WHERE rank <= 10
