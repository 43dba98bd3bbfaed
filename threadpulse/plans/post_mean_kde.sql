-- Exact Gaussian density of each per-post mean over posts that have all three.
WITH m AS (
  SELECT post_id, avg(negative_score) AS avg_negative, avg(neutral_score) AS avg_neutral,
         avg(positive_score) AS avg_positive
  FROM comments c WHERE pred_label IS NOT NULL
    AND EXISTS (SELECT 1 FROM posts p WHERE p.post_id = c.post_id) GROUP BY 1
),
w AS (SELECT * FROM m WHERE avg_negative IS NOT NULL AND avg_neutral IS NOT NULL AND avg_positive IS NOT NULL),
u AS (SELECT sentiment, value FROM w UNPIVOT (value FOR sentiment IN (avg_negative, avg_neutral, avg_positive))),
s AS (SELECT sentiment, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h FROM u GROUP BY 1),
g AS (SELECT r.i / 100.0 AS x FROM range(0, 101) r(i))
SELECT s.sentiment, g.x, s.n, s.h AS bandwidth,
       CASE WHEN s.n >= 2 AND s.h > 0 THEN
         sum(exp(-((g.x - u.value) / s.h) * ((g.x - u.value) / s.h) / 2)) / (s.n * s.h * sqrt(2 * pi())) END AS density
FROM s JOIN u USING (sentiment) CROSS JOIN g
GROUP BY s.sentiment, g.x, s.n, s.h
