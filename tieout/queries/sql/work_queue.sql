-- uses: break_report
WITH entries AS (
    SELECT
        * EXCLUDE (break_type, priority),
        date_diff('microsecond', detected_at, TIMESTAMP '2024-03-29 16:30:00') AS us
    FROM break_resolutions
)
SELECT
    trade_id, symbol, side, break_type, priority, broker_value, exchange_value, difference, traded_at,
    coalesce(status, 'UNASSIGNED') AS status, break_id, resolved_by, resolution_note, detected_at,
    CASE priority WHEN 'HIGH' THEN 4 WHEN 'MEDIUM' THEN 24 WHEN 'LOW' THEN 72 END AS sla_hours,
    CAST(sign(us) * ((abs(us) + 180_000_000) // 360_000_000) * 0.1 AS DECIMAL(12, 1)) AS hours_open,
    CAST(sla_hours - hours_open AS DECIMAL(12, 1)) AS sla_remaining_hours,
    CASE
        WHEN sla_remaining_hours IS NULL THEN 'NOT_LOGGED'
        WHEN sla_remaining_hours < 0 THEN 'BREACHED'
        WHEN sla_remaining_hours < 2 THEN 'DUE_SOON'
        ELSE 'ON_TIME'
    END AS urgency
FROM break_report LEFT JOIN entries USING (trade_id)
