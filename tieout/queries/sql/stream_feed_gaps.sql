-- uses: raw_trades
WITH gaps AS (
    SELECT
        source, ingested_at AS gap_start,
        lead(ingested_at) OVER (PARTITION BY source ORDER BY ingested_at) AS gap_end
    FROM (SELECT DISTINCT source, ingested_at FROM raw_trades WHERE ingested_at <= TIMESTAMP '2024-03-29 16:30:00')
)
SELECT
    * EXCLUDE (us),
    CAST(sign(us) * ((abs(us) + 180_000_000) // 360_000_000) * 0.1 AS DECIMAL(12, 1)) AS gap_hours,
    if(us > 24 * 3_600_000_000, 'error', 'warn') AS status
FROM (SELECT *, date_diff('microsecond', gap_start, coalesce(gap_end, TIMESTAMP '2024-03-29 16:30:00')) AS us FROM gaps)
WHERE us > 12 * 3_600_000_000
