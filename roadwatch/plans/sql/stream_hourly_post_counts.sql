SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour, count(*) AS posts,
       count(*) FILTER (WHERE geo IS NOT NULL AND geo <> '') AS geotagged,
       count(*) FILTER (WHERE epoch_us(collected_at) - epoch_us(created_at) > 3600000000) AS late
FROM posts GROUP BY 1
