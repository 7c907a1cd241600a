-- uses: trade_outcomes
SELECT
    coalesce(o.symbol, 'all') AS symbol, coalesce(outcome, 'all') AS break_type,
    coalesce(o.priority, 'all') AS priority,
    count(*) AS break_count, count(DISTINCT trade_id) AS trade_count,
    sum(exposure) AS total_exposure, max(exposure) AS max_exposure
FROM trade_outcomes o
WHERE outcome <> 'MATCHED'
GROUP BY CUBE (o.symbol, outcome, o.priority)
HAVING count(*) > 0
