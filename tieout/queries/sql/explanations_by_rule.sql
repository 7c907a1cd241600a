-- The explanations of missing trades that need no search for fills over time.
-- uses: missing_trade_causes, mistyped_id_pairs, split_fill_matches, orphan_one_to_one, double_bookings
WITH links AS (
    SELECT 2 AS strength, 'MISTYPED_ID' AS explanation, broker_trade_id, exchange_trade_id FROM mistyped_id_pairs
    UNION ALL SELECT 3, 'SPLIT_FILL', broker_trade_id, exchange_trade_id FROM split_fill_matches
    UNION ALL SELECT 4, 'REBOOKED', broker_trade_id, exchange_trade_id FROM orphan_one_to_one
),
findings AS (
    SELECT strength, explanation, broker_trade_id AS trade_id, exchange_trade_id AS related_trade_id FROM links
    UNION ALL SELECT strength, explanation, exchange_trade_id, broker_trade_id FROM links
    UNION ALL SELECT 5, 'DOUBLE_BOOKING', trade_id, original_trade_id FROM double_bookings
    UNION ALL SELECT 1, 'REFUSED_BY_STAGING', trade_id, NULL FROM missing_trade_causes WHERE cause <> 'NEVER_SENT'
    UNION ALL SELECT 6, 'UNEXPLAINED', trade_id, NULL FROM missing_trade_causes
)
SELECT DISTINCT ON (trade_id) trade_id, break_type, explanation, related_trade_id
FROM findings JOIN missing_trade_causes USING (trade_id)
ORDER BY trade_id, strength, related_trade_id
