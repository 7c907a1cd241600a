-- uses: trade_outcomes
SELECT
    time_bucket(INTERVAL 30 MINUTES, traded_at) AS window_start,
    count(*) AS total_trades,
    count(*) FILTER (outcome = 'MATCHED') AS matched_count,
    total_trades - matched_count AS total_breaks,
    CAST((20000 * matched_count + total_trades) // nullif(2 * total_trades, 0) * 0.01 AS DECIMAL(5, 2)) AS match_rate,
    count(*) FILTER (priority = 'HIGH') AS high_count,
    high_count > 10 AS action_required
FROM trade_outcomes
GROUP BY window_start
