-- Daily sentiment means unpivoted to one row per community, day and sentiment.
WITH c AS (
  SELECT c.*, make_timestamp(c.created_utc * 1000000) AS ts
  FROM comments c
  WHERE c.pred_label IS NOT NULL AND c.created_utc >= 1767227400 - 30 * 86400
), t AS (
  SELECT p.subreddit_name, date_trunc('day', c.ts) AS bucket,
         strftime(date_trunc('day', c.ts), '%Y-%m-%d') AS bucket_label,
         avg(c.negative_score) AS negative,
         avg(c.neutral_score) AS neutral,
         avg(c.positive_score) AS positive
  FROM c JOIN posts p ON p.post_id = c.post_id
  GROUP BY 1, 2, 3
)
SELECT subreddit_name, bucket, bucket_label, sentiment, score
FROM t UNPIVOT INCLUDE NULLS (score FOR sentiment IN (positive, neutral, negative))
