-- uses: work_queue
SELECT
    count(*) FILTER (status = 'UNASSIGNED') AS unassigned,
    count(*) FILTER (status = 'IN_PROGRESS') AS in_progress,
    count(*) FILTER (status = 'RESOLVED') AS resolved,
    count(*) FILTER (sla_remaining_hours < 0) AS sla_breached
FROM work_queue
