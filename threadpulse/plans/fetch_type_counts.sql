-- Stored posts per community and listing type.
SELECT subreddit_name, fetch_type, count(*) AS n_posts FROM posts GROUP BY 1, 2
