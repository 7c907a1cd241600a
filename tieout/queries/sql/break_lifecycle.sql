-- uses: outcomes_by_run
WITH runs AS (
    SELECT run_at, row_number() OVER (ORDER BY run_at) AS run_no, lead(run_at) OVER (ORDER BY run_at) AS next_run_at
    FROM scheduled_runs
),
broken AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY trade_id ORDER BY run_at) AS stretch
    FROM (SELECT DISTINCT trade_id, run_at FROM outcomes_by_run WHERE NOT is_matched) JOIN runs USING (run_at)
)
SELECT
    trade_id,
    (row_number() OVER (PARTITION BY trade_id ORDER BY stretch))::INTEGER AS episode_no,
    min(run_at) AS opened_at,
    arg_max_null(next_run_at, run_at) AS cleared_at,
    count(*)::INTEGER AS runs_open
FROM broken
GROUP BY trade_id, stretch
