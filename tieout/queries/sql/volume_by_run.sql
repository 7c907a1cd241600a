-- uses: raw_trades
WITH runs AS (SELECT run_at, lag(run_at, 1, '-infinity') OVER (ORDER BY run_at) AS previous FROM scheduled_runs),
volumes AS (
    SELECT run_at, s.source, count(t.ingested_at) AS new_rows
    FROM (SELECT *, unnest(['broker', 'exchange']) AS source FROM runs) s
    LEFT JOIN raw_trades t ON t.source = s.source AND ingested_at > previous AND ingested_at <= run_at
    GROUP BY ALL
)
SELECT
    *,
    if(count(*) OVER earlier >= 5, floor(median(new_rows) OVER earlier), NULL)::BIGINT AS usual_rows,
    CASE
        WHEN new_rows < 0.5 * usual_rows THEN 'SHORT'
        WHEN new_rows > 1.5 * usual_rows THEN 'SWOLLEN'
        WHEN usual_rows IS NOT NULL THEN 'USUAL'
    END AS status
FROM volumes
WINDOW earlier AS (PARTITION BY source ORDER BY run_at ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
