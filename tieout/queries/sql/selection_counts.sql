-- uses: work_queue
WITH waiting AS (FROM work_queue WHERE status IN ('UNASSIGNED', 'IN_PROGRESS'))
SELECT *, (SELECT count(*) FROM work_queue) AS total_rows, greatest((selected_rows + 19) // 20, 1) AS page_count
FROM (
    SELECT 'default' AS selection, count(*) AS selected_rows FROM waiting
    UNION ALL SELECT 'open', count(*) FROM work_queue WHERE status = 'OPEN'
    UNION ALL SELECT 'high_one_symbol', count(*) FROM waiting WHERE priority = 'HIGH' AND symbol = 'ZORVAK'
    UNION ALL SELECT 'nothing', 0
)
