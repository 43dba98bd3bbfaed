-- 50-bin density of each probability over all labelled comments, every bin present.
WITH l AS (SELECT negative_score, neutral_score, positive_score FROM comments WHERE pred_label IS NOT NULL),
u AS (SELECT sentiment, value FROM l UNPIVOT (value FOR sentiment IN (negative_score, neutral_score, positive_score))),
b AS (SELECT sentiment, CAST(least(50, 1 + floor(50 * value)) AS INTEGER) AS bin, count(*) AS n FROM u GROUP BY 1, 2),
g AS (SELECT s.sentiment, CAST(r.bin AS INTEGER) AS bin
      FROM (VALUES ('negative_score'), ('neutral_score'), ('positive_score')) s(sentiment),
           range(1, 51) r(bin)),
t AS (SELECT sentiment, sum(n) AS total FROM b GROUP BY 1)
SELECT g.sentiment, g.bin, coalesce(b.n, 0) AS n,
       CASE WHEN t.total > 0 THEN coalesce(b.n, 0) / (t.total * 0.02) END AS density
FROM g LEFT JOIN b USING (sentiment, bin) LEFT JOIN t USING (sentiment)
