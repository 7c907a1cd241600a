-- The staged trades as if that load had never landed.
-- uses: valid_trades, backed_out_load
SELECT * FROM valid_trades
WHERE source <> 'broker' OR ingested_at IS DISTINCT FROM (FROM backed_out_load)
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source, trade_id)
