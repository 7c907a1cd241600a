-- uses: missing_trades, matched_trades
SELECT
    c.trade_id, symbol, side, quantity, price, traded_at,
    min(o.trade_id) AS original_trade_id, count(DISTINCT o.trade_id) AS original_count
FROM missing_trades c JOIN matched_trades o USING (symbol, side, quantity, price, traded_at)
WHERE break_type = 'MISSING_FROM_EXCHANGE'
GROUP BY ALL
