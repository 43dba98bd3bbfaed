-- Raw comment export cleaned, with text features, one row per trimmed comment id.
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
