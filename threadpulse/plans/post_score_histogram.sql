-- Per community, 25 equal bins of each per-post mean in percent of the posts that have it.
WITH m AS (
  SELECT p.subreddit_name, c.post_id, avg(c.negative_score) AS avg_negative,
         avg(c.neutral_score) AS avg_neutral, avg(c.positive_score) AS avg_positive
  FROM comments c JOIN posts p ON p.post_id = c.post_id WHERE c.pred_label IS NOT NULL GROUP BY 1, 2
), u AS (
  SELECT subreddit_name, sentiment, value FROM m
  UNPIVOT (value FOR sentiment IN (avg_negative, avg_neutral, avg_positive))
), b AS (
  SELECT subreddit_name, sentiment, CAST(least(25, 1 + floor(25 * value)) AS INTEGER) AS bin, count(*) AS n
  FROM u GROUP BY 1, 2, 3
)
SELECT b.subreddit_name, b.sentiment, b.bin, b.n,
       100.0 * b.n / sum(b.n) OVER (PARTITION BY b.subreddit_name, b.sentiment) AS percent
FROM b
