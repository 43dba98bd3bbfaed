-- Every grain's trend at 00:30 on each of 31 days, from the comments written by then.
WITH a AS (
  SELECT epoch(TIMESTAMP '2026-01-01 00:30:00')::BIGINT - 86400 * d AS as_of FROM range(31) r(d)
), g AS (SELECT * FROM (VALUES ('hour', 4), ('day', 30), ('week', 90), ('month', 365)) g(grain, days))
SELECT make_timestamp(a.as_of * 1000000) AS as_of, p.subreddit_name, g.grain,
       date_trunc(g.grain, make_timestamp(c.created_utc * 1000000)) AS bucket, count(*) AS n_comments,
       avg(c.negative_score) AS avg_negative, avg(c.neutral_score) AS avg_neutral, avg(c.positive_score) AS avg_positive
FROM comments c JOIN posts p ON p.post_id = c.post_id CROSS JOIN g
JOIN a ON c.created_utc BETWEEN a.as_of - 86400 * g.days AND a.as_of
WHERE c.pred_label IS NOT NULL
GROUP BY 1, 2, 3, 4
