-- uses: trade_outcomes
WITH counted AS (
    SELECT
        price_tolerance,
        (SELECT count(*) FROM trade_outcomes) AS total_trades,
        count(trade_id) AS matched_count,
        coalesce(sum(exposure), 0) AS waived_exposure
    FROM (SELECT unnest([0.00, 0.01, 0.05, 0.10, 1.00])::DECIMAL(10, 2) AS price_tolerance)
    LEFT JOIN trade_outcomes ON broker_qty = exchange_qty AND abs(broker_price - exchange_price) <= price_tolerance
    GROUP BY price_tolerance
)
SELECT
    price_tolerance, total_trades, matched_count, total_trades - matched_count AS total_breaks,
    CAST((20000 * matched_count + total_trades) // nullif(2 * total_trades, 0) * 0.01 AS DECIMAL(5, 2)) AS match_rate,
    waived_exposure
FROM counted
