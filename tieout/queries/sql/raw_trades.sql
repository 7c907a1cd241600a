-- Both raw feeds.
SELECT *, 'broker' AS source FROM raw_broker_trades
UNION ALL
SELECT *, 'exchange' AS source FROM raw_exchange_trades
