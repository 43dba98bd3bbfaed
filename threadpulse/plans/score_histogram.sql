-- Per community, 25 equal bins of each probability over labelled comments, in percent.
WITH l AS (
  SELECT p.subreddit_name, c.negative_score, c.neutral_score, c.positive_score
  FROM comments c JOIN posts p ON p.post_id = c.post_id WHERE c.pred_label IS NOT NULL
), t AS (SELECT subreddit_name, count(*) AS total FROM l GROUP BY 1),
u AS (
  SELECT subreddit_name, sentiment, value FROM l
  UNPIVOT (value FOR sentiment IN (negative_score, neutral_score, positive_score))
), b AS (
  SELECT subreddit_name, sentiment, CAST(least(25, 1 + floor(25 * value)) AS INTEGER) AS bin, count(*) AS n
  FROM u GROUP BY 1, 2, 3
)
SELECT b.subreddit_name, b.sentiment, b.bin, (b.bin - 1) / 25.0 AS bin_low, b.bin / 25.0 AS bin_high,
       b.n, 100.0 * b.n / t.total AS percent
FROM b JOIN t USING (subreddit_name)
