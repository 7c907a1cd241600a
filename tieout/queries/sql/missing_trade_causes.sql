-- uses: missing_trades, raw_trades
SELECT
    m.trade_id, break_type,
    CASE
        WHEN count(source) = 0 THEN 'NEVER_SENT'
        WHEN bool_or(quantity > 0 AND price > 0) THEN 'NO_STAMP'
        ELSE 'INVALID_VALUES'
    END AS cause,
    count(source) AS refused_rows,
    max(ingested_at) AS last_refused_at
FROM (SELECT DISTINCT trade_id, break_type FROM missing_trades) m
LEFT JOIN raw_trades r ON r.trade_id = m.trade_id AND break_type = 'MISSING_FROM_' || upper(source)
GROUP BY m.trade_id, break_type
