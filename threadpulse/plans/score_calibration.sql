-- Bins of the score of each comment's own label, in percent per community and label.
WITH w AS (
  SELECT p.subreddit_name, c.pred_label,
         CASE c.pred_label WHEN 'negative' THEN c.negative_score WHEN 'neutral' THEN c.neutral_score
                           WHEN 'positive' THEN c.positive_score END AS score
  FROM comments c JOIN posts p ON p.post_id = c.post_id
), b AS (
  SELECT subreddit_name, pred_label, CAST(least(25, 1 + floor(25 * score)) AS INTEGER) AS bin, count(*) AS n
  FROM w WHERE score IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, 100.0 * n / sum(n) OVER (PARTITION BY subreddit_name, pred_label) AS percent FROM b
