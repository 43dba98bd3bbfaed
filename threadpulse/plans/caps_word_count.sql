-- Shouted words per comment: white-space tokens of two or more characters with an
-- upper-case letter and no lower-case or title-case letter.
SELECT comment_id,
       CAST(len(list_filter(
         regexp_split_to_array(body, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
         lambda t: length(t) > 1 AND regexp_matches(t, '\p{Lu}') AND NOT regexp_matches(t, '[\p{Ll}\p{Lt}]'))) AS INTEGER) AS caps_words
FROM comments
