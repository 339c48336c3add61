WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC, favorite_count DESC, retweet_count DESC) AS rn,
           count(*) OVER (PARTITION BY post_id) AS copies
    FROM posts
)
SELECT post_id, created_at, collected_at, user_id, text, geo, retweet_count, favorite_count, copies FROM r WHERE rn = 1
