WITH stops AS (SELECT list(word) AS sw FROM stop_words),
dict AS (SELECT list(DISTINCT word) AS dw FROM dictionary_words),
vocab AS (SELECT list(word ORDER BY position) AS vw FROM (SELECT DISTINCT position, word FROM keyword_lists WHERE list = 'features')),
hand AS (
    SELECT doc_id, CAST(min(b) AS INTEGER) AS label, count(*) AS copies
    FROM corpus_labels WHERE b IS NOT NULL GROUP BY doc_id HAVING min(b) = max(b)
),
labelled AS (SELECT c.doc_id, list_transform(vocab.vw, lambda w: CASE WHEN list_contains(list_filter(list_transform(list_filter(list_filter(regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(coalesce(c.text, ''), '(?i)(n''t|''s|''m|''d|''ll|''re|''ve)\b', ' ', 'g'), '\.{2,}|--|[;@#$%&?!*,:()\[\]{}<>"]', ' ', 'g'), '[.'']+(\s|$)', ' ', 'g'), '\s+'), lambda t: t <> '' AND regexp_full_match(t, '\p{L}+')), lambda t: NOT list_contains(stops.sw, t)), lambda t: lower(t)), lambda t: list_contains(dict.dw, t)), w) THEN 1 ELSE 0 END) AS features, h.label FROM corpus c JOIN hand h ON h.doc_id = c.doc_id, stops, dict, vocab),
split AS (SELECT *, (('0x' || substr(md5('40:' || CAST(doc_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 33 AS is_test FROM labelled),
train AS (SELECT * FROM split WHERE NOT is_test),
train_long AS (SELECT label, generate_subscripts(features, 1) - 1 AS position, unnest(features) AS x FROM train),
overall AS (SELECT position, avg(x) AS q FROM train_long GROUP BY position),
eps AS (SELECT 1e-9 * max(q * (1 - q)) AS eps FROM overall),
priors AS (SELECT label, count(*) * 1.0 / (SELECT count(*) FROM train) AS prior FROM train GROUP BY label),
params AS (
    SELECT t.label, t.position, p.prior, avg(t.x) AS mean, avg(t.x) * (1 - avg(t.x)) + eps.eps AS variance
    FROM train_long t JOIN priors p ON p.label = t.label, eps GROUP BY t.label, t.position, p.prior, eps.eps
),
test AS (SELECT doc_id AS _k, features, label FROM split WHERE is_test),
t_long AS (SELECT _k, generate_subscripts(features, 1) - 1 AS position, unnest(features) AS x FROM test),
t_scores AS (
    SELECT l._k, m.label, ln(any_value(m.prior)) - 0.5 * sum(ln(m.variance) + (l.x - m.mean) * (l.x - m.mean) / m.variance) AS score
    FROM t_long l JOIN params m ON m.position = l.position GROUP BY l._k, m.label
),
t_pred AS (
    SELECT _k, CASE WHEN max(CASE WHEN label = 1 THEN score END) > max(CASE WHEN label = 0 THEN score END) THEN 1 ELSE 0 END AS prediction
    FROM t_scores GROUP BY _k
)
SELECT CAST(t.label AS INTEGER) AS label, p.prediction, count(*) AS documents,
       count(*) * 1.0 / (SELECT count(*) FROM test) AS share
FROM test t JOIN t_pred p ON p._k = t._k GROUP BY t.label, p.prediction
