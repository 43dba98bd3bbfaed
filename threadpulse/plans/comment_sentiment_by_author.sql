-- Labelled comments per community and author, with label shares and the share of the community.
WITH a AS (
  SELECT p.subreddit_name, c.author, count(*) AS n,
         count(*) FILTER (c.pred_label = 'negative') AS neg, count(*) FILTER (c.pred_label = 'neutral') AS neu,
         count(*) FILTER (c.pred_label = 'positive') AS pos
  FROM comments c JOIN posts p ON p.post_id = c.post_id WHERE c.pred_label IS NOT NULL GROUP BY 1, 2
)
SELECT subreddit_name, author, n AS n_labelled, 100.0 * neg / n AS pct_negative, 100.0 * neu / n AS pct_neutral,
       100.0 * pos / n AS pct_positive, 100.0 * n / sum(n) OVER (PARTITION BY subreddit_name) AS pct_of_community
FROM a
