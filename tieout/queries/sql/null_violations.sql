-- uses: raw_trades
SELECT 'raw_' || source || '_trades' AS table_name, 'ingested_at' AS column_name, trade_id, NULL::BIGINT AS break_id
FROM raw_trades WHERE ingested_at IS NULL
UNION ALL SELECT 'break_resolutions', 'detected_at', trade_id, break_id FROM break_resolutions WHERE detected_at IS NULL
UNION ALL SELECT 'break_resolutions', 'status', trade_id, break_id FROM break_resolutions WHERE status IS NULL
