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
geo_parsed AS (
    SELECT p.*, CASE WHEN json_valid(g.j) AND json_type(g.j) = 'OBJECT' AND json_type(g.j, '$.coordinates') = 'ARRAY'
                     THEN TRY_CAST(json_extract(g.j, '$.coordinates') AS DOUBLE[]) END AS coords
    FROM posts p, LATERAL (SELECT replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(geo, '\bu([''"])', '\1', 'g'), '\bNone\b', 'null', 'g'), '\bTrue\b', 'true', 'g'), '\bFalse\b', 'false', 'g'), '''', '"') AS j) g
),
geo_points AS (
    SELECT *, CASE WHEN len(coords) >= 2 THEN coords[1] END AS lat,
              CASE WHEN len(coords) >= 2 THEN coords[2] END AS lon
    FROM geo_parsed
),
located AS (
    SELECT * FROM geo_points WHERE geo IS NOT NULL AND geo <> '' AND lat IS NOT NULL AND lon IS NOT NULL
),
pts AS (SELECT DISTINCT lat, lon FROM located),
cand AS (
    SELECT pt.lat, pt.lon, g.place_id, g.name AS place, g.suburb, g.city,
           2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(g.latitude) - radians(pt.lat)) / 2), 2) + cos(radians(pt.lat)) * cos(radians(g.latitude)) * pow(sin((radians(g.longitude) - radians(pt.lon)) / 2), 2)))) AS distance_km
    FROM pts pt JOIN gazetteer g ON g.latitude IS NOT NULL AND g.longitude IS NOT NULL
    WHERE pt.lat IS NOT NULL AND pt.lon IS NOT NULL
),
best AS (
    SELECT lat, lon, arg_min(place_id, (distance_km, place_id)) AS place_id, min(distance_km) AS distance_km
    FROM cand WHERE distance_km <= 2.0 GROUP BY lat, lon
),
near AS (
    SELECT b.*, g.name AS place, g.suburb, g.city FROM best b JOIN gazetteer g ON g.place_id = b.place_id
),
geocoded AS (SELECT l.post_id, l.text, n.place_id, n.place FROM located l LEFT JOIN near n ON n.lat = l.lat AND n.lon = l.lon),
texts AS (SELECT DISTINCT text AS _k FROM geocoded),
text_feats AS (SELECT _k, list_transform(vocab.vw, lambda w: CASE WHEN list_contains(list_filter(list_transform(list_filter(list_filter(regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(coalesce(_k, ''), '(?i)(n''t|''s|''m|''d|''ll|''re|''ve)\b', ' ', 'g'), '\.{2,}|--|[;@#$%&?!*,:()\[\]{}<>"]', ' ', 'g'), '[.'']+(\s|$)', ' ', 'g'), '\s+'), lambda t: t <> '' AND regexp_full_match(t, '\p{L}+')), lambda t: NOT list_contains(stops.sw, t)), lambda t: lower(t)), lambda t: list_contains(dict.dw, t)), w) THEN 1 ELSE 0 END) AS features FROM texts, stops, dict, vocab),
p_long AS (SELECT _k, generate_subscripts(features, 1) - 1 AS position, unnest(features) AS x FROM text_feats),
p_scores AS (
    SELECT l._k, m.label, ln(any_value(m.prior)) - 0.5 * sum(ln(m.variance) + (l.x - m.mean) * (l.x - m.mean) / m.variance) AS score
    FROM p_long l JOIN params m ON m.position = l.position GROUP BY l._k, m.label
),
p_pred AS (
    SELECT _k, CASE WHEN max(CASE WHEN label = 1 THEN score END) > max(CASE WHEN label = 0 THEN score END) THEN 1 ELSE 0 END AS prediction
    FROM p_scores GROUP BY _k
),
pos AS (SELECT g.* FROM geocoded g JOIN p_pred pr ON pr._k = g.text WHERE pr.prediction = 1)
SELECT place_id, any_value(place) AS place, count(*) AS posts, count(DISTINCT post_id) AS distinct_posts FROM pos GROUP BY place_id
