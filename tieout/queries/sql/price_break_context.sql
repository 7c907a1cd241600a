-- uses: mismatched_trades, matched_trades
WITH agreed AS (
    SELECT symbol, traded_at AS reference_at, min(price) AS reference_price FROM matched_trades GROUP BY ALL
)
SELECT
    trade_id, m.symbol, traded_at, broker_price, exchange_price, reference_price, reference_at,
    CASE sign(abs(broker_price - reference_price) - abs(exchange_price - reference_price))
        WHEN -1 THEN 'broker' WHEN 1 THEN 'exchange' WHEN 0 THEN 'tie'
    END AS nearer_side
FROM mismatched_trades m ASOF LEFT JOIN agreed a ON a.symbol = m.symbol AND traded_at >= reference_at
WHERE price_diff > 0
