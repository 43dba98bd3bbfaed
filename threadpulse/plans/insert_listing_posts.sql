-- Outcome of inserting every listed item into the stored posts, the first insertable appearance winning.
WITH s AS (SELECT DISTINCT ON (snapshot_id) * FROM listing_snapshots),
u AS (
  SELECT snapshot_id, fetched_at, subreddit, fetch_type,
         CAST(generate_subscripts(posts, 1) AS BIGINT) AS listing_rank, unnest(posts) AS p
  FROM s
), i AS (
  SELECT snapshot_id, fetched_at, listing_rank, lower(p.id) AS post_id, lower(p.title) AS title,
         lower(coalesce(p.author, 'none')) AS author, p.score,
         CAST(trunc(p.created_utc) AS BIGINT) AS created_utc,
         make_timestamp(CAST(trunc(p.created_utc) AS BIGINT) * 1000000) AS created_datetime,
         lower(fetch_type) AS fetch_type, lower(subreddit) AS subreddit_name
  FROM u
), r AS (
  SELECT *, count(*) FILTER (title IS NOT NULL AND score IS NOT NULL AND created_utc IS NOT NULL
                             AND subreddit_name IN (SELECT lower(name) FROM communities))
              OVER (PARTITION BY post_id ORDER BY fetched_at, snapshot_id, listing_rank
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier FROM i
)
SELECT snapshot_id, listing_rank, post_id, title, author, score, created_utc, created_datetime,
       fetch_type, subreddit_name,
       CASE WHEN post_id IS NULL OR title IS NULL OR score IS NULL OR created_utc IS NULL THEN 'null_field'
            WHEN post_id IN (SELECT post_id FROM posts) OR earlier > 0 THEN 'duplicate_key'
            WHEN subreddit_name NOT IN (SELECT lower(name) FROM communities) THEN 'missing_parent'
            ELSE 'inserted' END AS outcome
FROM r
