-- Stored posts per community.
SELECT subreddit_name, count(*) AS n_posts FROM posts GROUP BY 1
