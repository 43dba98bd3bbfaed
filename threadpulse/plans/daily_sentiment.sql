-- Mean sentiment per community and UTC day over the last 30 days before the reporting time.
WITH c AS (
  SELECT c.*, make_timestamp(c.created_utc * 1000000) AS ts
  FROM comments c
  WHERE c.pred_label IS NOT NULL AND c.created_utc >= 1767227400 - 30 * 86400
)
SELECT p.subreddit_name,
       date_trunc('day', c.ts) AS bucket,
       strftime(date_trunc('day', c.ts), '%Y-%m-%d') AS bucket_label,
       count(*) AS n_comments,
       avg(c.negative_score) AS avg_negative,
       avg(c.neutral_score) AS avg_neutral,
       avg(c.positive_score) AS avg_positive
FROM c JOIN posts p ON p.post_id = c.post_id
GROUP BY 1, 2, 3
