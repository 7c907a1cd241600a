WITH summed AS (
    SELECT
        break_type,
        sum(date_diff('microsecond', detected_at, resolved_at)) AS us,
        count(resolved_at - detected_at)::HUGEINT * 360_000_000 AS us_per_tenth,
        count(*) AS resolved_count
    FROM break_resolutions
    WHERE status = 'RESOLVED'
    GROUP BY break_type
)
SELECT
    break_type,
    CAST(sign(us) * ((2 * abs(us) + us_per_tenth) // (2 * us_per_tenth)) * 0.1 AS DECIMAL(12, 1)) AS avg_hours,
    resolved_count
FROM summed
