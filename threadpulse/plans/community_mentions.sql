-- Comments that name a registered community as a whole word, by the community they stand in.
-- The names of these tables hold letters, digits and underscores only, so each is one word of a body.
WITH names AS (SELECT DISTINCT lower(name) AS mentioned FROM communities WHERE name <> ''),
words AS (
  SELECT DISTINCT comment_id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{M}\p{Nd}_]+')) AS mentioned FROM comments
)
SELECT w.mentioned, p.subreddit_name, count(*) AS n_comments, count(c.pred_label) AS n_labelled,
       avg(c.negative_score) FILTER (c.pred_label IS NOT NULL) AS avg_negative,
       avg(c.neutral_score) FILTER (c.pred_label IS NOT NULL) AS avg_neutral,
       avg(c.positive_score) FILTER (c.pred_label IS NOT NULL) AS avg_positive
FROM words w JOIN names USING (mentioned) JOIN comments c USING (comment_id) JOIN posts p ON p.post_id = c.post_id
GROUP BY 1, 2
