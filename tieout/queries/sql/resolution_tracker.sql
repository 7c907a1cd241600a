-- uses: sla_report
SELECT
    break_id, trade_id, break_type, priority, status, hours_open, detected_at, resolved_by, resolution_note,
    rank() OVER (ORDER BY detected_at DESC NULLS FIRST) AS list_rank
FROM sla_report
WHERE status IN ('OPEN', 'IN_PROGRESS')
