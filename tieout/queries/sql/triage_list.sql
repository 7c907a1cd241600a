-- uses: work_queue
SELECT
    trade_id, symbol, side, break_type, priority, traded_at, status, break_id,
    rank() OVER (ORDER BY CASE priority WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END, traded_at) AS list_rank
FROM work_queue
WHERE status IN ('UNASSIGNED', 'IN_PROGRESS')
