-- Only these checks can fail: the others hold by the way in which their relations are made.
-- uses: raw_trades, staged_trades, break_report, match_summary
WITH offences AS (
    SELECT 'raw_' || source || '_trades' AS relation_name, 'quantity' AS column_name, 'range' AS check_kind,
        trade_id, symbol, side, traded_at, quantity::VARCHAR AS bad_value
    FROM raw_trades WHERE quantity <= 0
    UNION ALL SELECT 'raw_' || source || '_trades', 'price', 'range', trade_id, symbol, side, traded_at, price::VARCHAR
    FROM raw_trades WHERE price <= 0
    UNION ALL SELECT 'staged_' || source, 'symbol', 'accepted', trade_id, symbol, side, traded_at, symbol
    FROM staged_trades WHERE symbol NOT IN (FROM listed_symbols)
    UNION ALL SELECT 'staged_' || source, 'side', 'accepted', trade_id, symbol, side, traded_at, side
    FROM staged_trades WHERE side NOT IN ('BUY', 'SELL')
    UNION ALL SELECT 'staged_' || source, 'trade_id', 'unique', trade_id, symbol, side, traded_at, trade_id
    FROM staged_trades QUALIFY count(*) OVER (PARTITION BY source, trade_id) > 1
    UNION ALL SELECT 'break_report', 'trade_id', 'unique', trade_id, symbol, side, traded_at, trade_id
    FROM break_report QUALIFY count(*) OVER (PARTITION BY trade_id) > 1
)
FROM offences
UNION ALL BY NAME
SELECT
    'match_summary' AS relation_name, 'match_rate' AS column_name,
    if(match_rate IS NULL, 'not_null', 'floor') AS check_kind, match_rate::VARCHAR AS bad_value
FROM match_summary
WHERE match_rate IS NULL OR match_rate < 90
