-- uses: trade_outcomes
SELECT
    trade_id, symbol, side, traded_at, outcome AS break_type, priority,
    coalesce(broker_price, exchange_price) AS broker_value,
    if(broker_price IS NULL, NULL, exchange_price) AS exchange_value,
    abs(broker_price - exchange_price) AS difference,
    if(outcome LIKE 'MISSING%', 'MISSING', 'PRICE/QTY') AS break_category,
    CASE priority WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END AS priority_order
FROM trade_outcomes
WHERE outcome <> 'MATCHED'
