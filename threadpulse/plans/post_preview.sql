-- Age at the reporting time and the first 100 characters of each distinct exported post.
SELECT trim(post_id, ' ') AS post_id, CAST(created_utc AS BIGINT) AS created_utc,
       1767227400 - created_utc AS age_seconds, substring(selftext, 1, 100) AS preview
FROM (SELECT DISTINCT * FROM raw_posts WHERE post_id IS NOT NULL)
