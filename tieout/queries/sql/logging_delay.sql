-- uses: break_lifecycle
WITH broken AS (
    SELECT trade_id, min(opened_at) AS opened_at, bool_or(cleared_at IS NULL) AS is_open
    FROM break_lifecycle
    GROUP BY ALL
),
entries AS (SELECT trade_id, min(detected_at) AS logged_at, count(*) AS n FROM break_resolutions GROUP BY ALL),
delays AS (
    SELECT
        opened_at, is_open, n IS NOT NULL AS is_logged,
        if(logged_at < opened_at, 0, epoch_us(logged_at) - epoch_us(opened_at)) AS micros
    FROM broken LEFT JOIN entries USING (trade_id)
)
SELECT
    opened_at AS run_at,
    count(*) AS new_breaks,
    count(*) FILTER (is_logged) AS logged,
    count(*) FILTER (NOT is_logged AND NOT is_open) AS cleared_unlogged,
    count(*) FILTER (NOT is_logged AND is_open) AS still_unlogged,
    CAST(
        ((sum(micros) + 180000000 * count(micros)) // nullif(360000000 * count(micros), 0))::BIGINT * 0.1
        AS DECIMAL(12, 1)
    ) AS avg_delay_hours
FROM delays
GROUP BY ALL
