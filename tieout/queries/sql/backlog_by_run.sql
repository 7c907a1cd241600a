-- uses: sla_report
WITH per_run AS (
    SELECT *, detected_at <= run_at AND (resolved_at IS NULL OR resolved_at > run_at) AS is_open
    FROM (SELECT *, unnest((SELECT list(run_at) FROM scheduled_runs)) AS run_at FROM sla_report)
)
SELECT
    run_at, priority,
    count(*) FILTER (is_open) AS open_count,
    count(*) FILTER (is_open AND run_at > detected_at + to_hours(coalesce(sla_target_hours, 72))) AS overdue_count,
    min(detected_at) FILTER (is_open) AS oldest_detected_at
FROM per_run
GROUP BY ALL
