-- uses: sla_report
WITH counted AS (
    SELECT
        count(*) AS total_logged,
        count(*) FILTER (status = 'OPEN') AS open_count,
        count(*) FILTER (status = 'IN_PROGRESS') AS in_progress_count,
        count(*) FILTER (status = 'RESOLVED') AS resolved_count,
        sum((hours_open * 10)::BIGINT) FILTER (status = 'RESOLVED') AS tenths,
        count(hours_open) FILTER (status = 'RESOLVED') AS n
    FROM sla_report
)
SELECT
    * EXCLUDE (tenths, n),
    CAST(sign(tenths) * ((2 * abs(tenths) + n) // (2 * n)) * 0.1 AS DECIMAL(12, 1)) AS avg_hours
FROM counted
