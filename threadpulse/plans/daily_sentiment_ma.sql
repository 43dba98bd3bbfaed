-- Daily sentiment with a trailing 7-row moving average of each bucket mean, per community.
WITH c AS (
  SELECT c.*, make_timestamp(c.created_utc * 1000000) AS ts
  FROM comments c
  WHERE c.pred_label IS NOT NULL AND c.created_utc >= 1767227400 - 30 * 86400
), t AS (
  SELECT p.subreddit_name, date_trunc('day', c.ts) AS bucket,
         avg(c.negative_score) AS avg_negative,
         avg(c.neutral_score) AS avg_neutral,
         avg(c.positive_score) AS avg_positive
  FROM c JOIN posts p ON p.post_id = c.post_id
  GROUP BY 1, 2
)
SELECT subreddit_name, bucket, avg_negative, avg_neutral, avg_positive,
       avg(avg_negative) OVER w AS avg_negative_ma,
       avg(avg_neutral) OVER w AS avg_neutral_ma,
       avg(avg_positive) OVER w AS avg_positive_ma
FROM t
WINDOW w AS (PARTITION BY subreddit_name ORDER BY bucket ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
