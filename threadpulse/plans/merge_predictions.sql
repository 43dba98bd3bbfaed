-- Stored comments with the latest prediction per comment merged in.
WITH p AS (
  SELECT comment_id, arg_max(logits, seq) AS logits FROM predictions WHERE logits IS NOT NULL GROUP BY 1
), e AS (
  SELECT comment_id, exp(logits[1] - list_max(logits)) AS a, exp(logits[2] - list_max(logits)) AS b,
         exp(logits[3] - list_max(logits)) AS c FROM p
), s AS (
  SELECT comment_id, a / (a + b + c) AS ns, b / (a + b + c) AS us, c / (a + b + c) AS ps FROM e
), l AS (
  SELECT *, CASE WHEN ns >= us AND ns >= ps THEN 'negative' WHEN us >= ps THEN 'neutral'
                 ELSE 'positive' END AS label FROM s
)
SELECT c.comment_id, c.post_id, c.author, c.body, c.score, c.created_utc, timezone('UTC', c.created_datetime) AS created_datetime,
       CASE WHEN l.comment_id IS NULL THEN c.negative_score ELSE l.ns END AS negative_score,
       CASE WHEN l.comment_id IS NULL THEN c.neutral_score ELSE l.us END AS neutral_score,
       CASE WHEN l.comment_id IS NULL THEN c.positive_score ELSE l.ps END AS positive_score,
       CASE WHEN l.comment_id IS NULL THEN c.pred_label ELSE l.label END AS pred_label
FROM comments c LEFT JOIN l ON l.comment_id = c.comment_id
