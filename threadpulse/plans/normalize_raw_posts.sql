-- Raw post export cleaned and de-duplicated to one row per trimmed post id.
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
