-- First ten posts of each listing after the one-year limit of top and controversial listings.
WITH s AS (SELECT DISTINCT ON (snapshot_id) * FROM listing_snapshots),
u AS (
  SELECT snapshot_id, fetched_at, subreddit, fetch_type,
         CAST(generate_subscripts(posts, 1) AS BIGINT) AS listing_rank, unnest(posts) AS p
  FROM s
), k AS (
  SELECT * FROM u
  WHERE fetch_type NOT IN ('top', 'controversial')
     OR p.created_utc >= epoch(fetched_at) - 365 * 86400
), r AS (
  SELECT snapshot_id, subreddit, fetch_type,
         row_number() OVER (PARTITION BY snapshot_id ORDER BY listing_rank) AS head_rank,
         listing_rank, p.id AS post_id
  FROM k
)
SELECT * FROM r WHERE head_rank <= 10
