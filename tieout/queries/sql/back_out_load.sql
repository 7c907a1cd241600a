-- uses: backed_out_load, staged_after_back_out, break_report, breaks_after_back_out
WITH withdrawn AS (
    SELECT DISTINCT trade_id, ingested_at AS loaded_at
    FROM raw_broker_trades
    WHERE ingested_at = (FROM backed_out_load) AND quantity > 0 AND price > 0
),
staged AS (
    SELECT trade_id, max(ingested_at) AS staged_at, count(*) AS n
    FROM staged_after_back_out
    WHERE source = 'broker'
    GROUP BY trade_id
)
SELECT
    trade_id,
    CASE WHEN n IS NULL THEN 'REMOVED' WHEN staged_at < loaded_at THEN 'RESTORED' ELSE 'UNCHANGED' END AS effect,
    staged_at,
    coalesce(n, 0) AS staged_rows,
    (SELECT count(*) FROM break_report r WHERE r.trade_id = w.trade_id) AS breaks_before,
    (SELECT count(*) FROM breaks_after_back_out r WHERE r.trade_id = w.trade_id) AS breaks_after
FROM withdrawn w LEFT JOIN staged USING (trade_id)
