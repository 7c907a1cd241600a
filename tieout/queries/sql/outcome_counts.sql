-- uses: trade_outcomes
SELECT
    count(*) AS total_trades,
    count(*) FILTER (outcome = 'MATCHED') AS matched_count,
    count(*) FILTER (outcome LIKE '%MISMATCH') AS mismatched_count,
    count(*) FILTER (outcome LIKE 'MISSING%') AS missing_count,
    count(*) FILTER (priority = 'HIGH') AS high_count,
    total_trades - matched_count AS total_breaks,
    CAST((20000 * matched_count + total_trades) // nullif(2 * total_trades, 0) * 0.01 AS DECIMAL(5, 2)) AS match_rate
FROM trade_outcomes
