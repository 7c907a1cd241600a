-- uses: work_queue
SELECT
    row_number() OVER (
        ORDER BY
            CASE priority WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END,
            sla_remaining_hours NULLS LAST, trade_id, break_id NULLS LAST, break_type, symbol, side
    ) AS row_no,
    priority, symbol, side, break_type, status, hours_open, sla_remaining_hours, urgency, resolved_by, trade_id
FROM work_queue
WHERE status IN ('UNASSIGNED', 'IN_PROGRESS')
QUALIFY row_no BETWEEN 21 AND 40
