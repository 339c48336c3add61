WITH arch AS (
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
withdrawn AS (SELECT DISTINCT CAST(json_extract(j, '$.delete.status.id') AS BIGINT) AS post_id FROM arch_kind
              WHERE is_obj AND json_type(j, '$.delete.status.id') IN ('UBIGINT', 'BIGINT'))
SELECT post_id, created_at, user_id, text FROM arch_first WHERE post_id NOT IN (SELECT post_id FROM withdrawn)
