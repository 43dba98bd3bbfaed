-- Every comment's three probabilities, one row per sentiment column, nulls kept.
SELECT comment_id, sentiment, probability
FROM (SELECT comment_id, negative_score, neutral_score, positive_score FROM comments)
UNPIVOT INCLUDE NULLS (probability FOR sentiment IN (negative_score, neutral_score, positive_score))
