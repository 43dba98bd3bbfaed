-- Per cycle and community, the first two unseen posts in balancing order.
WITH cnt AS MATERIALIZED (
  SELECT subreddit_name, fetch_type, count(*) AS stored_count FROM posts GROUP BY 1, 2
), ord AS MATERIALIZED (
  SELECT g.subreddit_name, g.fetch_type,
         row_number() OVER (PARTITION BY g.subreddit_name
                            ORDER BY coalesce(c.stored_count, 0), g.fetch_type) AS type_rank
  FROM (SELECT lower(s.name) AS subreddit_name, t.fetch_type
        FROM communities s, (VALUES ('rising'), ('hot'), ('controversial'), ('top')) t(fetch_type)) g
  LEFT JOIN cnt c ON c.subreddit_name = g.subreddit_name AND c.fetch_type = g.fetch_type
), snap AS MATERIALIZED (
  SELECT fetched_at, lower(subreddit) AS subreddit_name, fetch_type, min(snapshot_id) AS snapshot_id
  FROM listing_snapshots WHERE fetch_type IN ('rising', 'hot', 'controversial', 'top')
  GROUP BY 1, 2, 3
), items AS MATERIALIZED (
  SELECT n.fetched_at, n.subreddit_name, n.fetch_type, o.type_rank,
         CAST(generate_subscripts(l.posts, 1) AS BIGINT) AS listing_rank, unnest(l.posts) AS p
  FROM snap n
  JOIN (SELECT DISTINCT ON (snapshot_id) * FROM listing_snapshots) l ON l.snapshot_id = n.snapshot_id
  JOIN ord o ON o.subreddit_name = n.subreddit_name AND o.fetch_type = n.fetch_type
), kept AS MATERIALIZED (
  SELECT fetched_at, subreddit_name, fetch_type, type_rank, listing_rank, lower(p.id) AS post_id
  FROM items
  WHERE fetch_type NOT IN ('top', 'controversial') OR p.created_utc >= epoch(fetched_at) - 365 * 86400
), unseen AS MATERIALIZED (
  SELECT k.* FROM kept k
  ANTI JOIN (SELECT post_id, subreddit_name FROM posts) p
    ON p.post_id = k.post_id AND p.subreddit_name = k.subreddit_name
), firsts AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY fetched_at, subreddit_name, post_id ORDER BY type_rank, listing_rank) AS hit
  FROM unseen
), picks AS (
  SELECT *, row_number() OVER (PARTITION BY fetched_at, subreddit_name ORDER BY type_rank, listing_rank) AS pick
  FROM firsts WHERE hit = 1
)
SELECT timezone('UTC', fetched_at) AS fetched_at, subreddit_name, CAST(pick AS INTEGER) AS pick, post_id, fetch_type, listing_rank
FROM picks WHERE pick <= 2
