-- The stamp of the broker's load that is backed out by default.
SELECT max(ingested_at) AS loaded_at FROM raw_broker_trades WHERE ingested_at < TIMESTAMP '2024-03-27 00:00:00'
