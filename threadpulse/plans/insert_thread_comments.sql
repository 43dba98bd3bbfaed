-- Outcome of inserting every admitted thread comment; its post may be stored or newly listed.
WITH ls AS (SELECT DISTINCT ON (snapshot_id) * FROM listing_snapshots),
lu AS (
  SELECT snapshot_id, fetched_at, subreddit, CAST(generate_subscripts(posts, 1) AS BIGINT) AS listing_rank,
         unnest(posts) AS p
  FROM ls
), li AS (
  SELECT lower(p.id) AS post_id, p.title, p.score, p.created_utc, lower(subreddit) AS subreddit_name
  FROM lu
), new_posts AS (
  SELECT post_id FROM li
  WHERE post_id IS NOT NULL AND title IS NOT NULL AND score IS NOT NULL AND created_utc IS NOT NULL
    AND post_id NOT IN (SELECT post_id FROM posts)
    AND subreddit_name IN (SELECT lower(name) FROM communities)
), known AS (SELECT post_id FROM posts UNION SELECT post_id FROM new_posts),
ts AS (SELECT DISTINCT ON (snapshot_id) * FROM thread_snapshots),
tu AS (
  SELECT snapshot_id, fetched_at, post_id, CAST(generate_subscripts(comments, 1) AS BIGINT) AS position,
         unnest(comments) AS c
  FROM ts
), top AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY position) AS k
  FROM tu WHERE c.kind = 'comment' AND c.parent_id = 't3_' || post_id
), adm AS (
  SELECT snapshot_id, fetched_at, position, c.id AS comment_id, post_id, c.author AS author, c.body AS body,
         c.score AS score, CAST(trunc(c.created_utc) AS BIGINT) AS created_utc
  FROM top WHERE k <= 100 AND c.author IS NOT NULL AND NOT contains(lower(c.author), 'moderator')
), r AS (
  SELECT *, count(*) FILTER (body IS NOT NULL AND score IS NOT NULL AND created_utc IS NOT NULL
                             AND post_id IN (SELECT post_id FROM known))
              OVER (PARTITION BY comment_id ORDER BY fetched_at, snapshot_id, position
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier FROM adm
)
SELECT snapshot_id, position, comment_id, post_id, author, body, score, created_utc,
       make_timestamp(created_utc * 1000000) AS created_datetime,
       CASE WHEN comment_id IS NULL OR post_id IS NULL OR body IS NULL OR score IS NULL OR created_utc IS NULL THEN 'null_field'
            WHEN comment_id IN (SELECT comment_id FROM comments) OR earlier > 0 THEN 'duplicate_key'
            WHEN post_id NOT IN (SELECT post_id FROM known) THEN 'missing_parent'
            ELSE 'inserted' END AS outcome
FROM r
