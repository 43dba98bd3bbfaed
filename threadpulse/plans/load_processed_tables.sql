-- Outcome of loading the cleaned legacy exports, posts first, then comments.
WITH pp AS (
WITH c AS (
  SELECT trim(post_id, ' ') AS post_id,
         lower(trim(subreddit, ' ')) AS subreddit,
         lower(regexp_replace(replace(trim(regexp_replace(title, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), '"', ''''), '[^\x00-\x7F]', '', 'g')) AS title,
         trim(author, ' ') AS author,
         CAST(score AS BIGINT) AS score,
         CAST(num_comments AS BIGINT) AS num_comments,
         CAST(created_utc AS BIGINT) AS created_utc,
         lower(regexp_replace(replace(trim(regexp_replace(selftext, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), '"', ''''), '[^\x00-\x7F]', '', 'g')) AS selftext,
         fetch_type,
         CAST(author_comment_karma AS BIGINT) AS author_comment_karma,
         CAST(author_link_karma AS BIGINT) AS author_link_karma
  FROM raw_posts WHERE post_id IS NOT NULL
), d AS (
  SELECT * FROM c
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY created_utc NULLS LAST, score NULLS LAST,
      title NULLS LAST, selftext NULLS LAST, author NULLS LAST, subreddit NULLS LAST,
      num_comments NULLS LAST, fetch_type NULLS LAST, author_comment_karma NULLS LAST,
      author_link_karma NULLS LAST) = 1
)
SELECT *, make_timestamp(created_utc * 1000000) AS created_ts,
       CAST(make_timestamp(created_utc * 1000000) AS DATE) AS created_date,
       strftime(make_timestamp(created_utc * 1000000), '%H:%M') AS created_time
FROM d
), pc AS (
WITH c AS (
  SELECT trim(comment_id, ' ') AS comment_id,
         trim(post_id, ' ') AS post_id,
         trim(parent_id, ' ') AS parent_id,
         trim(author, ' ') AS author,
         lower(regexp_replace(replace(trim(regexp_replace(body, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), '"', ''''), '[^\x00-\x7F]', '', 'g')) AS body,
         CAST(score AS BIGINT) AS score,
         CAST(created_utc AS BIGINT) AS created_utc,
         CAST(author_comment_karma AS BIGINT) AS author_comment_karma,
         CAST(author_link_karma AS BIGINT) AS author_link_karma
  FROM raw_comments WHERE comment_id IS NOT NULL
), d AS (
  SELECT * FROM c
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY created_utc NULLS LAST, score NULLS LAST,
      body NULLS LAST, post_id NULLS LAST, parent_id NULLS LAST, author NULLS LAST,
      author_comment_karma NULLS LAST, author_link_karma NULLS LAST) = 1
)
SELECT *, make_timestamp(created_utc * 1000000) AS created_ts,
       CAST(make_timestamp(created_utc * 1000000) AS DATE) AS created_date,
       strftime(make_timestamp(created_utc * 1000000), '%H:%M') AS created_time,
       CAST(length(body) AS INTEGER) AS body_len_chars,
       CAST(len(regexp_extract_all(body, '[^ ]+')) AS INTEGER) AS body_len_words,
       CAST(len(regexp_extract_all(body, 'https?://[^ \t\n\x0B\f\r]+')) AS INTEGER) AS num_urls,
       CAST(dayofweek(make_timestamp(created_utc * 1000000)) + 1 AS INTEGER) AS created_dayofweek
FROM d
), pr AS (
  SELECT post_id,
         CASE WHEN post_id IS NULL OR title IS NULL OR author IS NULL OR score IS NULL OR created_utc IS NULL
                   OR fetch_type IS NULL OR subreddit IS NULL THEN 'null_field'
              WHEN post_id IN (SELECT post_id FROM posts) THEN 'duplicate_key'
              WHEN lower(subreddit) NOT IN (SELECT lower(name) FROM communities) THEN 'missing_parent'
              ELSE 'inserted' END AS outcome
  FROM pp
), known AS (SELECT post_id FROM posts UNION SELECT post_id FROM pr WHERE outcome = 'inserted'),
cr AS (
  SELECT comment_id,
         CASE WHEN comment_id IS NULL OR post_id IS NULL OR author IS NULL OR body IS NULL OR score IS NULL
                   OR created_utc IS NULL THEN 'null_field'
              WHEN comment_id IN (SELECT comment_id FROM comments) THEN 'duplicate_key'
              WHEN post_id NOT IN (SELECT post_id FROM known) THEN 'missing_parent'
              ELSE 'inserted' END AS outcome
  FROM pc
)
SELECT 'posts' AS target, post_id AS id, outcome FROM pr
UNION ALL
SELECT 'comments' AS target, comment_id AS id, outcome FROM cr
