-- Each feed's freshness at every scheduled run, and once more, without a run, over all its loads at the close.
-- uses: raw_trades
WITH newest AS (
    SELECT
        run_at, source,
        (
            SELECT max(ingested_at) FROM raw_trades r
            WHERE r.source = s.source AND r.ingested_at <= coalesce(run_at, 'infinity')
        ) AS newest_load
    FROM (SELECT run_at, unnest(['broker', 'exchange']) AS source FROM (FROM scheduled_runs UNION ALL SELECT NULL)) s
),
aged AS (
    SELECT *, date_diff('microsecond', newest_load, coalesce(run_at, TIMESTAMP '2024-03-29 16:30:00')) AS us FROM newest
)
SELECT
    * EXCLUDE (us),
    CAST(sign(us) * ((abs(us) + 180_000_000) // 360_000_000) * 0.1 AS DECIMAL(12, 1)) AS age_hours,
    CASE WHEN us <= 12 * 3_600_000_000 THEN 'pass' WHEN us <= 24 * 3_600_000_000 THEN 'warn' ELSE 'error' END
        AS status
FROM aged
