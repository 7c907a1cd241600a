-- uses: trade_outcomes
SELECT
    * EXCLUDE (outcome, priority, exposure),
    abs(broker_price - exchange_price) AS price_diff, abs(broker_qty - exchange_qty) AS qty_diff,
    outcome AS break_type, priority
FROM trade_outcomes
WHERE outcome LIKE '%MISMATCH'
