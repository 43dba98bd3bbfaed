-- Rotation types with no stored post, per registered community.
SELECT lower(s.name) AS subreddit_name, t.fetch_type
FROM communities s, (VALUES ('rising'), ('hot'), ('controversial'), ('top')) t(fetch_type)
WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.subreddit_name = lower(s.name)
                                          AND p.fetch_type = t.fetch_type)
