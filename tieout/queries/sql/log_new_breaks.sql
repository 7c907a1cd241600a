-- uses: break_report
WITH unlogged AS (
    SELECT DISTINCT ON (trade_id) trade_id, break_type, priority
    FROM break_report ANTI JOIN break_resolutions USING (trade_id)
    ORDER BY trade_id, priority_order, break_type
)
SELECT * FROM break_resolutions
UNION ALL BY NAME
SELECT
    (SELECT coalesce(max(break_id), 0) FROM break_resolutions) + row_number() OVER (ORDER BY trade_id) AS break_id,
    *, TIMESTAMP '2024-03-29 16:30:00' AS detected_at, 'OPEN' AS status
FROM unlogged
