-- uses: feed_freshness
SELECT * FROM feed_freshness WHERE run_at IS NOT NULL
