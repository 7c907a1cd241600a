-- The desk's actions replayed one at a time per trade: each with its verdict and the log row as it leaves it.
-- uses: break_report
WITH RECURSIVE turns AS (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY acted_at, action_id) AS turn FROM break_actions
),
report AS (
    SELECT DISTINCT ON (trade_id) trade_id, break_type AS report_type, priority AS report_priority
    FROM break_report
    ORDER BY trade_id, priority_order, break_type
),
entries AS (SELECT DISTINCT ON (trade_id) * FROM break_resolutions ORDER BY trade_id, detected_at NULLS LAST, break_id),
replay AS (
    SELECT
        trade_id, 0::BIGINT AS turn, NULL::VARCHAR AS verdict,
        break_id, break_type, priority, detected_at, resolved_at, resolved_by, resolution_note, status
    FROM (SELECT DISTINCT trade_id FROM turns) LEFT JOIN entries USING (trade_id)
    UNION ALL
    SELECT
        trade_id, turn, verdict, break_id,
        if(is_new, report_type, break_type),
        CASE WHEN applied = 'ESCALATE' THEN 'HIGH' WHEN is_new THEN report_priority ELSE priority END,
        if(is_new, acted_at, detected_at),
        if(applied = 'RESOLVE', acted_at, resolved_at),
        if(applied = 'OWN' OR (applied = 'RESOLVE' AND (is_new OR actor <> '')), actor, resolved_by),
        CASE applied
            WHEN 'RESOLVE' THEN note
            WHEN 'ESCALATE' THEN concat(resolution_note, if(is_new, '', ' '), '[ESCALATED]')
            ELSE resolution_note
        END,
        CASE applied WHEN 'OWN' THEN 'IN_PROGRESS' WHEN 'RESOLVE' THEN 'RESOLVED' ELSE if(is_new, 'OPEN', status) END
    FROM (
        SELECT *, verdict = 'INSERTED' AS is_new, if(verdict IN ('INSERTED', 'UPDATED'), action_type, '') AS applied
        FROM (
            SELECT
                t.*, p.* EXCLUDE (trade_id, turn, verdict), report_type, report_priority,
                CASE
                    WHEN action_type NOT IN ('OWN', 'RESOLVE', 'ESCALATE') THEN 'UNKNOWN_ACTION'
                    WHEN report_type IS NULL THEN 'NO_BREAK'
                    WHEN status = 'RESOLVED' THEN 'ALREADY_RESOLVED'
                    WHEN action_type = 'ESCALATE' AND report_priority = 'HIGH' THEN 'ALREADY_HIGH'
                    ELSE if(break_type IS NULL, 'INSERTED', 'UPDATED')
                END AS verdict
            FROM replay p
            JOIN turns t ON t.trade_id = p.trade_id AND t.turn = p.turn + 1
            LEFT JOIN report r ON r.trade_id = p.trade_id
        )
    )
),
new_ids AS (
    SELECT
        trade_id,
        (SELECT coalesce(max(break_id), 0) FROM break_resolutions) + row_number() OVER (ORDER BY acted_at, action_id)
            AS new_id
    FROM replay JOIN turns USING (trade_id, turn)
    WHERE verdict = 'INSERTED'
)
SELECT * REPLACE (coalesce(break_id, new_id) AS break_id)
FROM replay JOIN turns USING (trade_id, turn) LEFT JOIN new_ids USING (trade_id)
