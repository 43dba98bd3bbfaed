-- Comments, top-level comments and placeholders per fetched thread.
WITH s AS (SELECT DISTINCT ON (snapshot_id) * FROM thread_snapshots)
SELECT snapshot_id, post_id,
       CAST(len(list_filter(comments, lambda x: x.kind = 'comment')) AS BIGINT) AS n_comments,
       CAST(len(list_filter(comments, lambda x: x.kind = 'comment' AND x.parent_id = 't3_' || post_id)) AS BIGINT) AS n_top_level,
       CAST(len(list_filter(comments, lambda x: x.kind = 'more')) AS BIGINT) AS n_more
FROM s
