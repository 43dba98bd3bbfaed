-- Labelled comments with their post's community.
SELECT c.comment_id, c.post_id, p.subreddit_name, c.pred_label, c.negative_score,
       c.neutral_score, c.positive_score, c.created_utc
FROM comments c JOIN posts p ON p.post_id = c.post_id
WHERE c.pred_label IS NOT NULL
