WITH s AS (
    SELECT post_id, arg_max(created_at, (collected_at, favorite_count, retweet_count)) AS created_at,
           arg_max(text, (collected_at, favorite_count, retweet_count)) AS text
    FROM posts
    WHERE created_at >= TIMESTAMPTZ '2014-12-30 00:00:00+00' AND created_at < TIMESTAMPTZ '2014-12-31 00:00:00+00'
    GROUP BY post_id
)
SELECT post_id, created_at, replace(text, ',', '') AS text FROM s
