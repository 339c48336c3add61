SELECT post_id, created_at, collected_at, text FROM posts
WHERE created_at >= TIMESTAMPTZ '2014-12-24 00:00:00+00' AND created_at < TIMESTAMPTZ '2015-01-02 00:00:00+00'
