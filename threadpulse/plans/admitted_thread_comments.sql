-- Each thread's first 100 top-level comments, then without deleted or moderator-named authors.
WITH s AS (SELECT DISTINCT ON (snapshot_id) * FROM thread_snapshots),
u AS (
  SELECT snapshot_id, post_id, CAST(generate_subscripts(comments, 1) AS BIGINT) AS position,
         unnest(comments) AS c
  FROM s
), t AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY position) AS k
  FROM u WHERE c.kind = 'comment' AND c.parent_id = 't3_' || post_id
)
SELECT snapshot_id, post_id, position, c.id AS comment_id, c.author AS author
FROM t
WHERE k <= 100 AND c.author IS NOT NULL AND NOT contains(lower(c.author), 'moderator')
