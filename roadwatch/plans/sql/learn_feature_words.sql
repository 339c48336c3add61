WITH tokens AS (
WITH stops AS (SELECT list(word) AS sw FROM stop_words),
dict AS (SELECT list(DISTINCT word) AS dw FROM dictionary_words),
vocab AS (SELECT list(word ORDER BY position) AS vw FROM (SELECT DISTINCT position, word FROM keyword_lists WHERE list = 'features'))
SELECT doc_id, list_filter(list_transform(list_filter(list_filter(regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''), '(?i)(n''t|''s|''m|''d|''ll|''re|''ve)\b', ' ', 'g'), '\.{2,}|--|[;@#$%&?!*,:()\[\]{}<>"]', ' ', 'g'), '[.'']+(\s|$)', ' ', 'g'), '\s+'), lambda t: t <> '' AND regexp_full_match(t, '\p{L}+')), lambda t: NOT list_contains(stops.sw, t)), lambda t: lower(t)), lambda t: list_contains(dict.dw, t)) AS tokens FROM corpus, stops, dict
), split AS (
WITH hand AS (
    SELECT doc_id, CAST(min(b) AS INTEGER) AS label, count(*) AS copies
    FROM corpus_labels WHERE b IS NOT NULL GROUP BY doc_id HAVING min(b) = max(b)
)
SELECT c.doc_id, h.label, (('0x' || substr(md5('40:' || CAST(c.doc_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 33 AS is_test FROM corpus c JOIN hand h ON h.doc_id = c.doc_id
), train AS (SELECT doc_id, label, list_distinct(tokens) AS words FROM split JOIN tokens USING (doc_id) WHERE NOT is_test),
size AS (SELECT count(*)::DOUBLE AS n, sum(label)::DOUBLE AS p FROM train),
counted AS (SELECT word, count(*) AS documents, sum(label)::BIGINT AS positives FROM (SELECT label, unnest(words) AS word FROM train) GROUP BY word),
scored AS (
    SELECT word, documents, positives, n * (n * positives - documents * p) * (n * positives - documents * p) / (documents * (n - documents) * p * (n - p)) AS score
    FROM counted, size WHERE n * positives > documents * p
)
SELECT (row_number() OVER (ORDER BY score DESC, word) - 1)::INTEGER AS position, word, documents, positives, score
FROM scored ORDER BY score DESC, word LIMIT 32
