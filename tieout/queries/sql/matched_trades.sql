-- uses: trade_outcomes
SELECT trade_id, symbol, side, broker_qty AS quantity, broker_price AS price, traded_at, outcome AS status
FROM trade_outcomes
WHERE outcome = 'MATCHED'
