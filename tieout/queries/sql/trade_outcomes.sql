-- uses: staged_trades
SELECT
    trade_id,
    coalesce(b.symbol, e.symbol) AS symbol,
    coalesce(b.side, e.side) AS side,
    coalesce(b.traded_at, e.traded_at) AS traded_at,
    b.price AS broker_price, b.quantity AS broker_qty, e.price AS exchange_price, e.quantity AS exchange_qty,
    CASE
        WHEN e.source IS NULL THEN 'MISSING_FROM_EXCHANGE'
        WHEN b.source IS NULL THEN 'MISSING_FROM_BROKER'
        WHEN (b.price, b.quantity) = (e.price, e.quantity) THEN 'MATCHED'
        WHEN b.quantity = e.quantity THEN 'PRICE_MISMATCH'
        WHEN b.price = e.price THEN 'QTY_MISMATCH'
        ELSE 'PRICE_AND_QTY_MISMATCH'
    END AS outcome,
    CASE
        WHEN outcome = 'MATCHED' THEN NULL
        WHEN abs(b.price - e.price) <= 0.10 THEN 'LOW'
        WHEN abs(b.price - e.price) <= 1.00 THEN 'MEDIUM'
        ELSE 'HIGH'
    END AS priority,
    CAST(
        abs(coalesce(b.price::DECIMAL(21, 2) * b.quantity, 0) - coalesce(e.price::DECIMAL(21, 2) * e.quantity, 0))
        AS DECIMAL(21, 2)
    ) AS exposure
FROM (FROM staged_trades WHERE source = 'broker') b
FULL JOIN (FROM staged_trades WHERE source = 'exchange') e USING (trade_id)
