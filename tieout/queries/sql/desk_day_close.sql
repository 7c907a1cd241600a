-- uses: apply_break_actions, break_report, end_of_day_restart
WITH entries AS (
    SELECT
        trade_id, break_id, status, resolved_by, TIMESTAMP '2024-03-29 16:30:00' AS as_of,
        date_diff('microsecond', detected_at, as_of) AS us,
        detected_at + to_hours(CASE priority WHEN 'HIGH' THEN 4 WHEN 'MEDIUM' THEN 24 ELSE 72 END) AS deadline,
        if(as_of > deadline, 'BREACHED', 'ON_TRACK') AS sla_status
    FROM apply_break_actions
),
queue AS (
    SELECT
        trade_id, break_id, priority, priority_order, symbol, side, break_type, resolved_by, sla_status,
        coalesce(status, 'UNASSIGNED') AS status,
        CAST(sign(us) * ((abs(us) + 180_000_000) // 360_000_000) * 0.1 AS DECIMAL(12, 1)) AS hours_open,
        CAST([4, 24, 72][priority_order] - hours_open AS DECIMAL(12, 1)) AS sla_remaining_hours,
        count(*) OVER () AS total_rows
    FROM end_of_day_restart LEFT JOIN entries USING (trade_id)
),
numbered AS (
    SELECT
        * EXCLUDE (priority_order),
        row_number() OVER (
            ORDER BY
                priority_order, sla_remaining_hours NULLS LAST, trade_id, break_id NULLS LAST, break_type, symbol, side
        ) AS row_no,
        count(*) OVER () AS selected_rows
    FROM queue
    WHERE status IN ('UNASSIGNED', 'IN_PROGRESS')
)
SELECT
    *,
    (row_no + 19) // 20 AS page_no,
    (selected_rows + 19) // 20 AS page_count,
    CASE
        WHEN sla_remaining_hours IS NULL THEN 'NOT_LOGGED'
        WHEN sla_remaining_hours < 0 THEN 'BREACHED'
        WHEN sla_remaining_hours < 2 THEN 'DUE_SOON'
        ELSE 'ON_TIME'
    END AS urgency,
    trade_id NOT IN (SELECT trade_id FROM break_report) AS is_new
FROM numbered
