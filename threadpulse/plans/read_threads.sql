-- Thread snapshots flattened to one row per comment item.
WITH s AS (SELECT DISTINCT ON (snapshot_id) * FROM thread_snapshots),
u AS (
  SELECT snapshot_id, fetched_at, post_id,
         CAST(generate_subscripts(comments, 1) AS BIGINT) AS position,
         unnest(comments) AS c
  FROM s
)
SELECT snapshot_id, timezone('UTC', fetched_at) AS fetched_at, post_id, position, c.id AS comment_id, c.kind, c.parent_id,
       c.author, c.body, c.score, c.created_utc,
       coalesce(c.parent_id = 't3_' || post_id, false) AS is_top_level
FROM u
