-- uses: break_lifecycle
SELECT
    run_at,
    count(*) FILTER (opened_at < run_at) AS brought_forward,
    count(*) FILTER (opened_at = run_at AND episode_no = 1) AS new_trades,
    count(*) FILTER (opened_at = run_at AND episode_no > 1) AS reopened_trades,
    count(*) FILTER (cleared_at = run_at) AS cleared_trades,
    count(trade_id) FILTER (cleared_at IS DISTINCT FROM run_at) AS carried_forward
FROM scheduled_runs
LEFT JOIN break_lifecycle ON opened_at <= run_at AND coalesce(cleared_at, 'infinity') >= run_at
GROUP BY run_at
