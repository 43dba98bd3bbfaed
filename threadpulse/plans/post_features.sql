-- Per-post rollup over labelled comments.
WITH c AS (
  SELECT post_id, count(*) AS n, avg(negative_score) AS an, avg(neutral_score) AS au,
         avg(positive_score) AS ap,
         count(*) FILTER (WHERE pred_label = 'positive') AS np,
         count(*) FILTER (WHERE pred_label = 'negative') AS nn
  FROM comments WHERE pred_label IS NOT NULL GROUP BY 1
)
SELECT p.post_id, p.subreddit_name, coalesce(c.n, 0) AS num_comments,
       c.an AS avg_negative, c.au AS avg_neutral, c.ap AS avg_positive,
       coalesce(c.np, 0) AS num_positive, coalesce(c.nn, 0) AS num_negative,
       100.0 * c.np / c.n AS pct_positive, 100.0 * c.nn / c.n AS pct_negative
FROM posts p LEFT JOIN c ON c.post_id = p.post_id
