-- uses: sla_report
SELECT
    date_trunc('week', detected_at)::DATE AS week_start, priority,
    count(*) FILTER (sla_status = 'MET') AS met,
    count(*) FILTER (sla_status = 'BREACHED') AS breached,
    count(*) FILTER (sla_status = 'ON_TRACK') AS on_track,
    CAST((20000 * met + (met + breached)) // nullif(2 * (met + breached), 0) * 0.01 AS DECIMAL(5, 2)) AS met_pct,
    median(hours_open::DECIMAL(13, 2)) FILTER (status = 'RESOLVED' AND resolved_at IS NOT NULL) AS median_hours
FROM sla_report
WHERE detected_at IS NOT NULL
GROUP BY week_start, priority
