-- Rotation types per community ranked by ascending stored count, ties by name.
WITH g AS (
  SELECT lower(s.name) AS subreddit_name, t.fetch_type
  FROM communities s, (VALUES ('rising'), ('hot'), ('controversial'), ('top')) t(fetch_type)
), c AS (
  SELECT g.subreddit_name, g.fetch_type,
         (SELECT count(*) FROM posts p WHERE p.subreddit_name = g.subreddit_name
                                        AND p.fetch_type = g.fetch_type) AS stored_count
  FROM g
)
SELECT subreddit_name, fetch_type, stored_count,
       CAST(row_number() OVER (PARTITION BY subreddit_name ORDER BY stored_count, fetch_type) AS INTEGER) AS type_rank
FROM c
