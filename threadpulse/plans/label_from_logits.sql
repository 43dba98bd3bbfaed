-- Softmax of each prediction's logits with the first largest class as label.
WITH p AS (
  SELECT seq, comment_id, logits, list_max(logits) AS m FROM predictions WHERE logits IS NOT NULL
), e AS (
  SELECT seq, comment_id, exp(logits[1] - m) AS a, exp(logits[2] - m) AS b, exp(logits[3] - m) AS c FROM p
), s AS (
  SELECT seq, comment_id, a / (a + b + c) AS negative_score, b / (a + b + c) AS neutral_score,
         c / (a + b + c) AS positive_score FROM e
)
SELECT seq, comment_id, negative_score, neutral_score, positive_score,
       CASE WHEN negative_score >= neutral_score AND negative_score >= positive_score THEN 'negative'
            WHEN neutral_score >= positive_score THEN 'neutral' ELSE 'positive' END AS pred_label
FROM s
