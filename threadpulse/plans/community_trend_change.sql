-- Daily means of the week from 2025-12-22 minus those of the week before, by day and as means of the days.
WITH d AS (
  SELECT p.subreddit_name, CAST(make_timestamp(c.created_utc * 1000000) AS DATE) AS d, avg(c.negative_score) AS neg,
         avg(c.neutral_score) AS neu, avg(c.positive_score) AS pos
  FROM comments c JOIN posts p ON p.post_id = c.post_id
  WHERE c.pred_label IS NOT NULL AND c.created_utc >= 1767227400 - 30 * 86400 GROUP BY 1, 2
), a AS (SELECT * FROM d WHERE d BETWEEN DATE '2025-12-22' AND DATE '2025-12-28'),
b AS (SELECT * REPLACE (d + 7 AS d) FROM d WHERE d BETWEEN DATE '2025-12-15' AND DATE '2025-12-21'),
wa AS (SELECT subreddit_name, avg(neg) AS neg, avg(neu) AS neu, avg(pos) AS pos FROM a GROUP BY 1),
wb AS (SELECT subreddit_name, avg(neg) AS neg, avg(neu) AS neu, avg(pos) AS pos FROM b GROUP BY 1),
k AS (SELECT subreddit_name, d FROM a UNION SELECT subreddit_name, CAST(d AS DATE) FROM b)
SELECT k.subreddit_name, k.d AS day, a.neg - b.neg AS change_negative, a.neu - b.neu AS change_neutral,
       a.pos - b.pos AS change_positive, wa.neg - wb.neg AS week_change_negative,
       wa.neu - wb.neu AS week_change_neutral, wa.pos - wb.pos AS week_change_positive
FROM k LEFT JOIN a ON a.subreddit_name = k.subreddit_name AND a.d = k.d
LEFT JOIN b ON b.subreddit_name = k.subreddit_name AND b.d = k.d
LEFT JOIN wa ON wa.subreddit_name = k.subreddit_name LEFT JOIN wb ON wb.subreddit_name = k.subreddit_name
