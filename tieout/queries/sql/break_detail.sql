-- uses: work_queue
SELECT
    trade_id, left(trade_id, 8) AS short_id, symbol, side, break_type, priority, status,
    break_id, resolved_by, resolution_note, sla_remaining_hours,
    status <> 'RESOLVED' AS can_own, can_own AS can_resolve, can_own AND priority <> 'HIGH' AS can_escalate
FROM work_queue
QUALIFY 1 = row_number() OVER (
    PARTITION BY trade_id
    ORDER BY
        CASE priority WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END,
        detected_at NULLS LAST, break_id NULLS LAST, break_type, symbol, side
)
