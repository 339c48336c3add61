WITH d AS (SELECT post_id, arg_max(created_at, collected_at) AS created_at FROM posts GROUP BY post_id)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, post_id) - 1 AS BIGINT) AS rank, post_id, created_at
FROM d ORDER BY created_at DESC, post_id LIMIT 100
