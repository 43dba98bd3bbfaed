-- Next communities table: registered rows plus every newly seen lower-cased name at priority 0.
WITH cand AS (
  SELECT DISTINCT lower(trim(subreddit, ' ')) AS name FROM listing_snapshots WHERE subreddit IS NOT NULL
)
SELECT name, priority FROM communities
UNION ALL
SELECT name, CAST(0 AS BIGINT) AS priority FROM cand
WHERE name NOT IN (SELECT lower(name) FROM communities)
