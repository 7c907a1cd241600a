-- uses: match_summary, held_figures, quality_report, alert_digest
-- staged as: released_trades
SELECT
    s.*, h.*,
    (SELECT count(*) FROM quality_report WHERE NOT passed) AS failed_checks,
    a.high_count,
    if(EXISTS (FROM quality_report WHERE NOT passed), NULL, a.alert_level) AS alert_level
FROM match_summary s, held_figures h, alert_digest a
