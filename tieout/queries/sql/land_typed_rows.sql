-- uses: raw_trades
SELECT
    source AS feed, trade_id, symbol, side, quantity, price, traded_at,
    coalesce(r.ingested_at, TIMESTAMP '2024-03-29 16:30:00') AS ingested_at
FROM raw_trades r
QUALIFY bool_and(
    (length(trade_id) <= 36 AND length(symbol) <= 10 AND length(side) <= 4) IS TRUE
    AND quantity IS NOT NULL AND price IS NOT NULL AND traded_at IS NOT NULL
) OVER (PARTITION BY source, r.ingested_at)
