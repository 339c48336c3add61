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
arch AS (
    SELECT path, line_no, line, CASE WHEN json_valid(line) THEN line END AS j
    FROM archive_lines
),
arch_obj AS (
    SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_obj FROM arch
),
arch_kind AS (
    SELECT *, CASE WHEN regexp_full_match(line, '\s*') THEN 'empty'
                   WHEN is_obj AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.text') = 'VARCHAR' THEN 'post'
                   WHEN is_obj AND json_type(j, '$.delete') = 'OBJECT' THEN 'delete'
                   ELSE 'broken' END AS kind
    FROM arch_obj
),
arch_posts AS (
    SELECT path, line_no,
           CAST(json_extract(j, '$.id') AS BIGINT) AS post_id,
           make_timestamp(CAST(json_extract_string(j, '$.timestamp_ms') AS BIGINT) * 1000) AS created_at,
           CAST(json_extract(j, '$.user.id') AS BIGINT) AS user_id,
           json_extract_string(j, '$.user.screen_name') AS screen_name,
           json_extract_string(j, '$.text') AS text,
           json_extract_string(j, '$.lang') AS lang,
           CASE WHEN json_type(j, '$.geo.coordinates') = 'ARRAY' THEN CAST(json_extract(j, '$.geo.coordinates[0]') AS DOUBLE) END AS lat,
           CASE WHEN json_type(j, '$.geo.coordinates') = 'ARRAY' THEN CAST(json_extract(j, '$.geo.coordinates[1]') AS DOUBLE) END AS lon,
           coalesce(CASE WHEN json_type(j, '$.entities.hashtags') = 'ARRAY' THEN json_extract_string(j, '$.entities.hashtags[*].text') END, []::VARCHAR[]) AS hashtags
    FROM arch_kind WHERE kind = 'post'
),
arch_dedup AS (
    SELECT post_id, arg_min(path, (path, line_no)) AS path, arg_min(line_no, (path, line_no)) AS line_no, count(*) AS copies
    FROM arch_posts WHERE NOT regexp_matches(path, '(^|/)[0-9]{4}/[0-9]{2}/[0-9]{2}/final\.json$')
    GROUP BY post_id
),
arch_first AS (
    SELECT a.post_id, a.path, a.line_no, a.created_at, a.user_id, a.text, a.lat, a.lon, a.hashtags, d.copies
    FROM arch_dedup d JOIN arch_posts a ON a.path = d.path AND a.line_no = d.line_no
),
inside AS (SELECT * FROM arch_posts WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat > 40.4774 AND lat < 40.9176 AND lon > -74.2589 AND lon < -73.7004),
texts AS (SELECT DISTINCT text AS _k FROM inside),
text_feats AS (SELECT _k, list_transform(vocab.vw, lambda w: CASE WHEN list_contains(list_filter(list_transform(list_filter(list_filter(regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(coalesce(_k, ''), '(?i)(n''t|''s|''m|''d|''ll|''re|''ve)\b', ' ', 'g'), '\.{2,}|--|[;@#$%&?!*,:()\[\]{}<>"]', ' ', 'g'), '[.'']+(\s|$)', ' ', 'g'), '\s+'), lambda t: t <> '' AND regexp_full_match(t, '\p{L}+')), lambda t: NOT list_contains(stops.sw, t)), lambda t: lower(t)), lambda t: list_contains(dict.dw, t)), w) THEN 1 ELSE 0 END) AS features FROM texts, stops, dict, vocab),
p_long AS (SELECT _k, generate_subscripts(features, 1) - 1 AS position, unnest(features) AS x FROM text_feats),
p_scores AS (
    SELECT l._k, m.label, ln(any_value(m.prior)) - 0.5 * sum(ln(m.variance) + (l.x - m.mean) * (l.x - m.mean) / m.variance) AS score
    FROM p_long l JOIN params m ON m.position = l.position GROUP BY l._k, m.label
),
p_pred AS (
    SELECT _k, CASE WHEN max(CASE WHEN label = 1 THEN score END) > max(CASE WHEN label = 0 THEN score END) THEN 1 ELSE 0 END AS prediction
    FROM p_scores GROUP BY _k
)
SELECT i.path, i.line_no, i.post_id, i.lat, i.lon FROM inside i JOIN p_pred pr ON pr._k = i.text WHERE pr.prediction = 1
