-- uses: break_report
WITH marked AS (
    SELECT *, traded_at > lag(traded_at) OVER (PARTITION BY symbol ORDER BY traded_at) + INTERVAL 5 MINUTES AS starts
    FROM break_report
)
SELECT
    symbol, min(traded_at) AS started_at, max(traded_at) AS ended_at,
    count(*) AS break_count, count(*) FILTER (priority = 'HIGH') AS high_count, count(DISTINCT trade_id) AS trade_count
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY traded_at) AS burst FROM marked)
GROUP BY symbol, burst
HAVING trade_count >= 3
