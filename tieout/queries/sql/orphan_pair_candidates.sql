-- uses: missing_trades
SELECT
    *,
    count(*) OVER (PARTITION BY broker_trade_id) = 1 AND count(*) OVER (PARTITION BY exchange_trade_id) = 1
        AS unambiguous
FROM (
    SELECT
        b.trade_id AS broker_trade_id, e.trade_id AS exchange_trade_id,
        min(abs(date_diff('microsecond', b.traded_at, e.traded_at))) AS gap_us
    FROM missing_trades b JOIN missing_trades e USING (symbol, side, quantity, price)
    WHERE b.break_type = 'MISSING_FROM_EXCHANGE' AND e.break_type = 'MISSING_FROM_BROKER'
    GROUP BY ALL
    HAVING gap_us <= 60_000_000
)
