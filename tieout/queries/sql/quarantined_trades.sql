-- All staged rows, the day's included, of the trades that fail a check in either feed.
-- uses: staged_after_delivery
SELECT * FROM staged_after_delivery
WHERE trade_id IN (
    SELECT trade_id FROM staged_after_delivery
    QUALIFY count(*) OVER (PARTITION BY source, trade_id) > 1
        OR symbol NOT IN (FROM listed_symbols) OR side NOT IN ('BUY', 'SELL')
)
