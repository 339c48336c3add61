WITH terms AS (SELECT list(word ORDER BY position) AS tw FROM (SELECT DISTINCT position, word FROM keyword_lists WHERE list = 'search')),
tok AS (SELECT post_id, list_transform(list_filter(regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''), '(?i)(n''t|''s|''m|''d|''ll|''re|''ve)\b', ' ', 'g'), '\.{2,}|--|[;@#$%&?!*,:()\[\]{}<>"]', ' ', 'g'), '[.'']+(\s|$)', ' ', 'g'), '\s+'), lambda t: t <> '' AND regexp_full_match(t, '\p{L}+')), lambda t: lower(t)) AS tokens FROM posts),
m AS (SELECT post_id, list_filter(terms.tw, lambda w: list_contains(tokens, w)) AS matched FROM tok, terms)
SELECT post_id, matched FROM m WHERE len(matched) > 0
