-- uses: outcomes_by_run
SELECT
    run_at,
    count(trade_id) AS total_trades,
    count(*) FILTER (is_matched) AS matched_count,
    total_trades - matched_count AS total_breaks,
    CAST((20000 * matched_count + total_trades) // nullif(2 * total_trades, 0) * 0.01 AS DECIMAL(5, 2)) AS match_rate,
    CASE WHEN match_rate >= 99 THEN 'GOOD' WHEN match_rate >= 95 THEN 'WARNING' ELSE 'CRITICAL' END AS status,
    count(*) FILTER (is_high) AS high_count,
    CASE WHEN high_count > 10 THEN 'ACTION REQUIRED' WHEN total_breaks > 0 THEN 'Breaks Detected' ELSE 'All Clear' END
        AS alert_level,
    run_at = max(run_at) OVER () AS is_latest
FROM scheduled_runs LEFT JOIN outcomes_by_run USING (run_at)
GROUP BY run_at
