-- uses: trade_outcomes
WITH daily AS (
    SELECT
        traded_at::DATE AS trade_date,
        count(*) AS total_trades, count(*) FILTER (outcome = 'MATCHED') AS matched_count
    FROM trade_outcomes
    GROUP BY ALL
),
rated AS (
    SELECT
        *,
        total_trades - matched_count AS total_breaks,
        CAST((20000 * matched_count + total_trades) // nullif(2 * total_trades, 0) * 0.01 AS DECIMAL(5, 2))
            AS match_rate,
        sum(matched_count) OVER seven_days AS week_matched,
        sum(total_trades) OVER seven_days AS week_total
    FROM daily
    WINDOW seven_days AS (ORDER BY trade_date RANGE INTERVAL 6 DAYS PRECEDING)
)
SELECT
    * EXCLUDE (week_matched, week_total),
    CASE WHEN match_rate >= 99 THEN 'GOOD' WHEN match_rate >= 95 THEN 'WARNING' ELSE 'CRITICAL' END AS status,
    CAST(match_rate - lag(match_rate) OVER (ORDER BY trade_date) AS DECIMAL(5, 2)) AS rate_change,
    CAST((20000 * week_matched + week_total) // nullif(2 * week_total, 0) * 0.01 AS DECIMAL(5, 2)) AS rate_7d
FROM rated
