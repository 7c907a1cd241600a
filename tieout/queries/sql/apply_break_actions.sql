-- uses: replayed_actions
WITH acted_on AS (
    SELECT DISTINCT ON (break_id)
        break_id, trade_id, break_type, priority, detected_at, resolved_at, resolved_by, resolution_note, status
    FROM replayed_actions
    WHERE break_id IS NOT NULL
    ORDER BY break_id, turn DESC
)
SELECT * FROM break_resolutions ANTI JOIN acted_on USING (break_id)
UNION ALL
SELECT * FROM acted_on
