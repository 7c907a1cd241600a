WITH spells AS (
    SELECT
        priority, status IS NOT DISTINCT FROM 'RESOLVED' AS is_resolved,
        epoch_us(if(is_resolved, resolved_at, TIMESTAMP '2024-03-29 16:30:00')) - epoch_us(detected_at) AS micros
    FROM break_resolutions
),
hourly AS (
    SELECT priority, micros // 3600000000 + 1 AS hour_no, count(*) AS ended, count(*) FILTER (is_resolved) AS resolved
    FROM spells
    WHERE micros >= 0
    GROUP BY ALL
),
watched AS (SELECT *, sum(ended) OVER (PARTITION BY priority ORDER BY hour_no DESC)::BIGINT AS watched FROM hourly)
SELECT
    priority, hour_no, watched, resolved,
    CAST(
        100 * product(1 - resolved / watched) OVER (PARTITION BY priority ORDER BY hour_no) + 1e-9 AS DECIMAL(5, 2)
    ) AS still_open_pct
FROM watched
WHERE resolved > 0
