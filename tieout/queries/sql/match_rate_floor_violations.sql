-- uses: trade_outcomes
SELECT
    period,
    count(*) AS total_trades,
    count(*) FILTER (outcome = 'MATCHED') AS matched_count,
    total_trades - matched_count AS total_breaks,
    CAST((20000 * matched_count + total_trades) // nullif(2 * total_trades, 0) * 0.01 AS DECIMAL(5, 2)) AS match_rate
FROM (SELECT outcome, unnest(['all', strftime(traded_at, '%Y-%m-%d')]) AS period FROM trade_outcomes)
GROUP BY period
HAVING match_rate < 90
