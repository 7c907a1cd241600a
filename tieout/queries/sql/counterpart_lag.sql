-- uses: first_arrivals
WITH lags AS (
    SELECT (exchange_seen::DATE - broker_seen::DATE)::INTEGER AS lag_days, count(*) AS trade_count
    FROM first_arrivals
    WHERE broker_seen IS NOT NULL AND exchange_seen IS NOT NULL
    GROUP BY ALL
)
SELECT
    lag_days, trade_count,
    CAST((20000 * near + trades) // nullif(2 * trades, 0) * 0.01 AS DECIMAL(5, 2)) AS within_pct
FROM (SELECT *, sum(trade_count) OVER (ORDER BY abs(lag_days)) AS near, sum(trade_count) OVER () AS trades FROM lags)
