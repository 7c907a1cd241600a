-- uses: missing_trades
WITH sides AS (
    SELECT *, count(*) OVER one_side AS trades, sum(quantity) OVER one_side AS shares
    FROM (SELECT DISTINCT * FROM missing_trades)
    WINDOW one_side AS (PARTITION BY symbol, side, price, traded_at, break_type)
)
SELECT
    symbol, side, price, traded_at, b.trade_id AS broker_trade_id, b.quantity AS broker_qty,
    e.trade_id AS exchange_trade_id, e.quantity AS fill_qty, e.trades AS fill_count
FROM sides b JOIN sides e USING (symbol, side, price, traded_at, shares)
WHERE b.break_type = 'MISSING_FROM_EXCHANGE' AND b.trades = 1 AND e.break_type = 'MISSING_FROM_BROKER' AND e.trades >= 2
