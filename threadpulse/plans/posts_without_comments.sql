-- Stored posts that have no stored comment.
SELECT post_id, subreddit_name, created_utc FROM posts p
WHERE NOT EXISTS (SELECT 1 FROM comments c WHERE c.post_id = p.post_id)
