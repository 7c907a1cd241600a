-- uses: trade_outcomes
SELECT *, (sum(break_count) OVER (PARTITION BY priority ORDER BY age_days DESC))::BIGINT AS this_old_or_older
FROM (
    SELECT
        priority,
        (DATE '2024-03-29' - traded_at::DATE)::INTEGER AS age_days,
        count(*) AS break_count,
        count(*) FILTER (trade_id NOT IN (SELECT trade_id FROM break_resolutions)) AS unlogged_count,
        sum(exposure) AS total_exposure
    FROM trade_outcomes
    WHERE outcome <> 'MATCHED' AND trade_id NOT IN (SELECT trade_id FROM break_resolutions WHERE status = 'RESOLVED')
    GROUP BY priority, age_days
)
