WITH per_user AS (SELECT user_id, count(DISTINCT post_id) AS posts FROM posts GROUP BY user_id),
total AS (SELECT count(DISTINCT post_id) AS n FROM posts),
names AS (SELECT user_id, arg_min(screen_name, (-epoch_us(collected_at), screen_name)) AS screen_name FROM posts GROUP BY user_id),
ranked AS (SELECT user_id, posts, row_number() OVER (ORDER BY posts DESC, user_id) - 1 AS rank FROM per_user)
SELECT CAST(r.rank AS BIGINT) AS rank, r.user_id, n.screen_name, r.posts, r.posts * 1.0 / total.n AS share
FROM ranked r JOIN names n USING (user_id), total WHERE r.rank < 20
