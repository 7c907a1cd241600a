-- uses: work_queue, sla_report
SELECT DISTINCT
    break_id, q.priority AS queue_priority, r.trade_id, r.priority AS log_priority, r.status,
    sla_remaining_hours, urgency, sla_status
FROM work_queue q JOIN sla_report r USING (break_id)
WHERE (urgency = 'BREACHED') <> (sla_status = 'BREACHED')
