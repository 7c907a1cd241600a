-- uses: match_summary, alert_digest, sla_report, land_feeds_replace, quality_report
-- staged as: staged_after_delivery
SELECT
    *,
    (SELECT high_count FROM alert_digest) AS high_breaks,
    (SELECT count(*) FROM sla_report WHERE sla_status = 'BREACHED') AS sla_breached,
    if(EXISTS (FROM land_feeds_replace WHERE feed = 'broker'), 'pass', 'error') AS broker_freshness,
    if(EXISTS (FROM land_feeds_replace WHERE feed = 'exchange'), 'pass', 'error') AS exchange_freshness,
    (SELECT count(*) FROM quality_report WHERE NOT passed) AS failed_checks,
    (SELECT alert_level FROM alert_digest WHERE NOT EXISTS (FROM quality_report WHERE NOT passed)) AS alert_level
FROM match_summary
