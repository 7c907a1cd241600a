-- uses: valid_trades
SELECT
    symbol, date_trunc('hour', traded_at) AS hour_start,
    count(*) FILTER (source = 'broker') AS broker_rows,
    count(*) FILTER (source = 'exchange') AS exchange_rows,
    sum(if(source = 'broker', quantity, 0))::BIGINT AS broker_qty,
    sum(if(source = 'exchange', quantity, 0))::BIGINT AS exchange_qty,
    broker_rows = exchange_rows AND broker_qty = exchange_qty AS balanced
FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM valid_trades)
GROUP BY symbol, hour_start
