-- uses: feed_freshness
SELECT * EXCLUDE (run_at) FROM feed_freshness WHERE run_at IS NULL
