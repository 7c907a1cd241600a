-- uses: raw_trades
SELECT
    source, * EXCLUDE (source),
    CASE WHEN quantity <= 0 THEN 'BAD_QUANTITY' WHEN price <= 0 THEN 'BAD_PRICE' ELSE 'NO_STAMP' END AS reason
FROM raw_trades
WHERE quantity <= 0 OR price <= 0 OR ingested_at IS NULL
