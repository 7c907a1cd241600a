-- uses: break_report, match_summary
WITH figures AS (
    SELECT
        summary_date AS alert_date,
        (SELECT count(*) FROM break_report WHERE priority = 'HIGH') AS high_count,
        (SELECT count(*) FROM break_report WHERE priority = 'MEDIUM') AS medium_count,
        (SELECT count(*) FROM break_report WHERE priority = 'LOW') AS low_count,
        CAST(coalesce(match_rate, 0) AS DECIMAL(5, 2)) AS match_rate, total_trades, total_breaks
    FROM match_summary
)
SELECT
    *,
    CASE WHEN high_count > 10 THEN 'ACTION REQUIRED' WHEN total_breaks > 0 THEN 'Breaks Detected' ELSE 'All Clear' END
        AS alert_level,
    format(
        '{}: reconciliation of {} matched {}% of {:,} trades. {:,} breaks: {} HIGH, {} MEDIUM, {} LOW.',
        alert_level, alert_date, match_rate::VARCHAR, total_trades, total_breaks, high_count, medium_count, low_count
    ) AS message
FROM figures
