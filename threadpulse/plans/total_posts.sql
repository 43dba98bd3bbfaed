-- Stored posts over all communities.
SELECT count(*) AS n_posts FROM posts
