-- The valid rows of each trade's newest load, per feed.
-- uses: valid_trades
SELECT * FROM valid_trades
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source, trade_id)
