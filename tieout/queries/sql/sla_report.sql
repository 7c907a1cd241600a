WITH timed AS (
    SELECT
        *,
        TIMESTAMP '2024-03-29 16:30:00' AS as_of,
        date_diff('microsecond', detected_at, coalesce(resolved_at, as_of)) AS us,
        CASE priority WHEN 'HIGH' THEN 4 WHEN 'MEDIUM' THEN 24 WHEN 'LOW' THEN 72 END AS sla_target_hours,
        detected_at + to_hours(coalesce(sla_target_hours, 72)) AS deadline
    FROM break_resolutions
)
SELECT
    break_id, trade_id, break_type, priority, status, detected_at, resolved_at, resolved_by, resolution_note,
    CAST(sign(us) * ((abs(us) + 180_000_000) // 360_000_000) * 0.1 AS DECIMAL(12, 1)) AS hours_open,
    sla_target_hours,
    CASE status
        WHEN 'RESOLVED' THEN if(resolved_at <= deadline, 'MET', 'BREACHED')
        ELSE if(as_of > deadline, 'BREACHED', 'ON_TRACK')
    END AS sla_status,
    rank() OVER (
        ORDER BY CASE priority WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END, detected_at DESC NULLS FIRST
    ) AS list_rank
FROM timed
