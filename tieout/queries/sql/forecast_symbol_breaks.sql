-- Least squares on the zero-filled series, kept as exact fractions until the end.
-- uses: trade_outcomes
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY traded_at::DATE) AS x FROM trade_outcomes),
series AS (
    SELECT symbol, x, count(*) FILTER (outcome <> 'MATCHED') AS y
    FROM (
        SELECT *, unnest(generate_series(1, (SELECT max(x) FROM numbered))) AS x
        FROM (SELECT DISTINCT symbol FROM numbered)
    )
    LEFT JOIN numbered USING (symbol, x)
    GROUP BY symbol, x
),
fitted AS (
    SELECT
        symbol, count(*) AS n, sum(y) AS breaks,
        n * sum(x * y) - sum(x) * sum(y) AS rise,
        greatest(n * sum(x * x) - sum(x) * sum(x), 1) AS run,
        2 * breaks * run + rise * n * (n + 1) AS next_top,
        2 * n * run AS next_bottom
    FROM series
    GROUP BY symbol
)
SELECT
    symbol, n AS day_count, breaks::BIGINT AS break_count,
    CAST(sign(rise) * ((20000 * abs(rise) + run) // (2 * run)) * 0.0001 AS DECIMAL(18, 4)) AS daily_trend,
    CAST((20000 * greatest(next_top, 0) + next_bottom) // (2 * next_bottom) * 0.0001 AS DECIMAL(18, 4))
        AS forecast_breaks
FROM fitted
