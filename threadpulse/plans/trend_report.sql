-- Every grain's per-community means with the grain's trailing moving average.
WITH c AS (
  SELECT c.*, make_timestamp(c.created_utc * 1000000) AS ts
  FROM comments c
  WHERE c.pred_label IS NOT NULL
), g AS (
  SELECT * FROM (VALUES ('hour', 4, 12), ('day', 30, 7), ('week', 90, 4), ('month', 365, 3))
         AS g(grain, lookback, width)
), t AS (
  SELECT p.subreddit_name, g.grain, g.width, date_trunc(g.grain, c.ts) AS bucket,
         avg(c.negative_score) AS avg_negative,
         avg(c.neutral_score) AS avg_neutral,
         avg(c.positive_score) AS avg_positive
  FROM c JOIN posts p ON p.post_id = c.post_id
  JOIN g ON c.created_utc >= 1767227400 - g.lookback * 86400
  GROUP BY 1, 2, 3, 4
), r AS (
  SELECT *, row_number() OVER (PARTITION BY subreddit_name, grain ORDER BY bucket) AS rn FROM t
)
SELECT a.subreddit_name, a.grain, a.bucket,
       CASE WHEN a.grain = 'hour' THEN strftime(a.bucket, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(a.bucket, '%Y-%m-%d') END AS bucket_label,
       a.avg_positive, a.avg_neutral, a.avg_negative,
       avg(b.avg_positive) AS avg_positive_ma,
       avg(b.avg_neutral) AS avg_neutral_ma,
       avg(b.avg_negative) AS avg_negative_ma
FROM r a JOIN r b
  ON a.subreddit_name = b.subreddit_name AND a.grain = b.grain
 AND b.rn BETWEEN a.rn - a.width + 1 AND a.rn
GROUP BY 1, 2, 3, 4, 5, 6, 7
