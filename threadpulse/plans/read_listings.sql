-- Listing snapshots flattened to one row per listed post.
WITH s AS (SELECT DISTINCT ON (snapshot_id) * FROM listing_snapshots),
u AS (
  SELECT snapshot_id, fetched_at, subreddit, fetch_type,
         CAST(generate_subscripts(posts, 1) AS BIGINT) AS listing_rank,
       unnest(posts) AS p
FROM s
)
SELECT snapshot_id, timezone('UTC', fetched_at) AS fetched_at, subreddit, fetch_type, listing_rank, p.id AS post_id, p.title, p.author,
       p.score, p.created_utc
FROM u
