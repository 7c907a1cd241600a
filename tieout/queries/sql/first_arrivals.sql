-- When each side first reported each trade validly.
-- uses: valid_trades
SELECT
    trade_id,
    min(ingested_at) FILTER (source = 'broker') AS broker_seen,
    min(ingested_at) FILTER (source = 'exchange') AS exchange_seen
FROM valid_trades
GROUP BY trade_id
