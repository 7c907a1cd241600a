-- uses: trade_outcomes
SELECT
    break_id, trade_id, break_type, status,
    CASE
        WHEN count(outcome) = 0 THEN 'UNKNOWN_TRADE'
        WHEN bool_and(outcome = 'MATCHED') THEN if(status = 'RESOLVED', NULL, 'CLEARED')
        WHEN status = 'RESOLVED' THEN 'STILL_BROKEN'
        WHEN NOT bool_or(outcome <> 'MATCHED' AND outcome = break_type) THEN 'TYPE_CHANGED'
    END AS finding
FROM break_resolutions LEFT JOIN trade_outcomes USING (trade_id)
GROUP BY break_id, trade_id, break_type, status
HAVING finding IS NOT NULL
