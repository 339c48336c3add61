WITH stops AS (SELECT list(word) AS sw FROM stop_words),
dict AS (SELECT list(DISTINCT word) AS dw FROM dictionary_words),
vocab AS (SELECT list(word ORDER BY position) AS vw FROM (SELECT DISTINCT position, word FROM keyword_lists WHERE list = 'features')),
hand AS (
    SELECT doc_id, CAST(min(b) AS INTEGER) AS label, count(*) AS copies
    FROM corpus_labels WHERE b IS NOT NULL GROUP BY doc_id HAVING min(b) = max(b)
),
r AS (SELECT doc_id, CAST(list_sum(list_transform(vocab.vw, lambda w: CASE WHEN list_contains(list_filter(list_transform(list_filter(list_filter(regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''), '(?i)(n''t|''s|''m|''d|''ll|''re|''ve)\b', ' ', 'g'), '\.{2,}|--|[;@#$%&?!*,:()\[\]{}<>"]', ' ', 'g'), '[.'']+(\s|$)', ' ', 'g'), '\s+'), lambda t: t <> '' AND regexp_full_match(t, '\p{L}+')), lambda t: NOT list_contains(stops.sw, t)), lambda t: lower(t)), lambda t: list_contains(dict.dw, t)), w) THEN 1 ELSE 0 END)) > 2 AS INTEGER) AS rule FROM corpus, stops, dict, vocab),
j AS (SELECT h.label AS hand, r.rule FROM r JOIN hand h ON h.doc_id = r.doc_id)
SELECT hand, rule, count(*) AS documents, count(*) * 1.0 / (SELECT count(*) FROM j) AS share FROM j GROUP BY hand, rule
