-- uses: break_report
SELECT
    trade_id, symbol, side, break_type, priority, broker_value, exchange_value, difference, traded_at,
    rank() OVER (ORDER BY traded_at DESC) AS list_rank
FROM break_report
WHERE break_category = 'PRICE/QTY' AND symbol IN (FROM listed_symbols)
