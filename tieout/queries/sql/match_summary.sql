-- uses: outcome_counts
SELECT
    DATE '2024-03-29' AS summary_date, total_trades, matched_count, total_breaks, match_rate,
    CASE WHEN match_rate >= 99 THEN 'GOOD' WHEN match_rate >= 95 THEN 'WARNING' ELSE 'CRITICAL' END AS status
FROM outcome_counts
