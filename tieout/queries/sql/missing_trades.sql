-- uses: trade_outcomes
SELECT
    trade_id, symbol, side,
    coalesce(broker_qty, exchange_qty) AS quantity, coalesce(broker_price, exchange_price) AS price,
    traded_at, outcome AS break_type, priority
FROM trade_outcomes
WHERE outcome LIKE 'MISSING%'
