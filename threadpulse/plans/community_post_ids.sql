-- Stored post ids per community.
SELECT subreddit_name, post_id FROM posts
