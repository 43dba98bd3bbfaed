-- Lexicon stand-in scores of every comment: polarity words counted on lower-cased
-- [a-z'] tokens, flipped after a negation, then logits, softmax and label.
WITH t AS (
  SELECT comment_id, regexp_extract_all(lower(coalesce(body, '')), '[a-z'']+') AS toks FROM comments
), s AS (
  SELECT comment_id,
         list_transform(toks, lambda x, i:
           (CASE WHEN list_contains(['amazing', 'awesome', 'best', 'brilliant', 'excellent', 'fantastic', 'glad', 'good', 'great', 'happy', 'helpful', 'love', 'nice', 'perfect', 'thanks', 'wonderful'], x) THEN 1
                 WHEN list_contains(['angry', 'awful', 'bad', 'hate', 'horrible', 'idiot', 'sad', 'stupid', 'terrible', 'useless', 'worst', 'wrong'], x) THEN -1 ELSE 0 END)
           * (CASE WHEN i > 1 AND list_contains(['never', 'no', 'not'], toks[i - 1]) THEN -1 ELSE 1 END)) AS pol
  FROM t
), c AS (
  SELECT comment_id, CAST(len(list_filter(pol, lambda p: p > 0)) AS DOUBLE) AS pos,
         CAST(len(list_filter(pol, lambda p: p < 0)) AS DOUBLE) AS neg
  FROM s
), l AS (
  SELECT comment_id, [neg - 0.5 * pos, 1.0 - 0.5 * (pos + neg), pos - 0.5 * neg] AS logits FROM c
), e AS (
  SELECT comment_id, logits, exp(logits[1] - list_max(logits)) AS a, exp(logits[2] - list_max(logits)) AS b,
         exp(logits[3] - list_max(logits)) AS x FROM l
), p AS (
  SELECT comment_id, logits, a / (a + b + x) AS negative_score, b / (a + b + x) AS neutral_score,
         x / (a + b + x) AS positive_score FROM e
)
SELECT comment_id, logits, negative_score, neutral_score, positive_score,
       CASE WHEN negative_score >= neutral_score AND negative_score >= positive_score THEN 'negative'
            WHEN neutral_score >= positive_score THEN 'neutral' ELSE 'positive' END AS pred_label
FROM p
