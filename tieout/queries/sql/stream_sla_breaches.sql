-- uses: sla_report
SELECT
    break_id, trade_id, priority,
    detected_at + to_hours(coalesce(sla_target_hours, 72)) AS deadline,
    status IS DISTINCT FROM 'RESOLVED' AS still_open
FROM sla_report
WHERE sla_status = 'BREACHED' AND deadline < TIMESTAMP '2024-03-29 16:30:00'
