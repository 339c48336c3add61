WITH s AS (
    SELECT post_id, arg_max(created_at, (collected_at, favorite_count, retweet_count)) AS created_at,
           arg_max(text, (collected_at, favorite_count, retweet_count)) AS text
    FROM posts
    WHERE created_at >= TIMESTAMPTZ '2014-12-30 00:00:00+00' AND created_at < TIMESTAMPTZ '2014-12-31 00:00:00+00'
    GROUP BY post_id
),
lines AS (SELECT created_at, post_id, generate_subscripts(parts, 1) AS part_no, unnest(parts) AS text
          FROM (SELECT created_at, post_id, regexp_split_to_array(replace(text, ',', ''), '\r\n|\r|\n') AS parts FROM s)),
start AS (SELECT coalesce(max(doc_id), -1) + 1 AS first_id FROM corpus)
SELECT doc_id, text FROM corpus
UNION ALL
SELECT start.first_id + row_number() OVER (ORDER BY created_at, post_id, part_no) - 1 AS doc_id, lines.text
FROM lines, start
