-- Exact Gaussian density of each probability over labelled comments, Scott's bandwidth.
WITH l AS (SELECT negative_score, neutral_score, positive_score FROM comments WHERE pred_label IS NOT NULL),
u AS (SELECT sentiment, value FROM l UNPIVOT (value FOR sentiment IN (negative_score, neutral_score, positive_score))),
s AS (SELECT sentiment, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h FROM u GROUP BY 1),
g AS (SELECT r.i / 100.0 AS x FROM range(0, 101) r(i))
SELECT s.sentiment, g.x, s.n, s.h AS bandwidth,
       CASE WHEN s.n >= 2 AND s.h > 0 THEN
         sum(exp(-((g.x - u.value) / s.h) * ((g.x - u.value) / s.h) / 2)) / (s.n * s.h * sqrt(2 * pi())) END AS density
FROM s JOIN u USING (sentiment) CROSS JOIN g
GROUP BY s.sentiment, g.x, s.n, s.h
