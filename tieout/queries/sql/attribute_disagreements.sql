-- uses: staged_trades
SELECT
    trade_id, b.symbol AS broker_symbol, e.symbol AS exchange_symbol, b.side AS broker_side, e.side AS exchange_side,
    date_diff('microsecond', b.traded_at, e.traded_at) AS time_gap_us
FROM staged_trades b JOIN staged_trades e USING (trade_id, price, quantity)
WHERE b.source = 'broker' AND e.source = 'exchange'
    AND (b.symbol, b.side, b.traded_at) <> (e.symbol, e.side, e.traded_at)
