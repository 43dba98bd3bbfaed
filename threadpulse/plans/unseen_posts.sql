-- Listed posts not yet stored under their community.
WITH s AS (SELECT DISTINCT ON (snapshot_id) * FROM listing_snapshots),
u AS (
  SELECT snapshot_id, fetched_at, lower(subreddit) AS subreddit_name, lower(unnest(posts).id) AS post_id
  FROM s
)
SELECT subreddit_name, post_id, timezone('UTC', min(fetched_at)) AS first_seen, count(DISTINCT snapshot_id) AS n_listings
FROM u
WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.post_id = u.post_id AND p.subreddit_name = u.subreddit_name)
GROUP BY 1, 2
