-- uses: trade_outcomes
SELECT
    symbol,
    count(*) FILTER (outcome = 'MATCHED') AS matched_count,
    count(*) FILTER (outcome LIKE '%MISMATCH') AS mismatched_count,
    count(*) FILTER (outcome LIKE 'MISSING%') AS missing_count,
    mismatched_count + missing_count AS total_breaks,
    count(*) AS total_trades,
    CAST((20000 * matched_count + total_trades) // nullif(2 * total_trades, 0) * 0.01 AS DECIMAL(5, 2)) AS match_rate
FROM trade_outcomes
GROUP BY symbol
