-- uses: sla_report
SELECT
    lower(trim(coalesce(resolved_by, ''), ' ')) AS owner_name,
    count(*) FILTER (is_resolved) AS resolved_count,
    count(*) FILTER (NOT is_resolved) AS unresolved_count,
    count(*) FILTER (is_resolved AND sla_status = 'BREACHED') AS resolved_late,
    count(*) FILTER (NOT is_resolved AND sla_status = 'BREACHED') AS overdue,
    min(detected_at) FILTER (NOT is_resolved) AS oldest_unresolved_at
FROM (SELECT *, status IS NOT DISTINCT FROM 'RESOLVED' AS is_resolved FROM sla_report)
GROUP BY ALL
