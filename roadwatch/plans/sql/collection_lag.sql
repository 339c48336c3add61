WITH f AS (
    SELECT post_id, arg_min(created_at, collected_at) AS created_at,
           arg_min((epoch_us(collected_at) - epoch_us(created_at)) / 1e6, collected_at) AS lag
    FROM posts GROUP BY post_id
)
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts,
       count(*) FILTER (WHERE lag > 3600) AS over_1_hour, max(lag) AS max_lag_seconds
FROM f GROUP BY 1
