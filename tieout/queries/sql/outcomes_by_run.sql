-- The comparison done afresh for every run, on the loads that it saw.
-- uses: valid_trades
WITH seen AS (
    SELECT * FROM scheduled_runs JOIN valid_trades ON ingested_at <= run_at
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY run_at, source, trade_id)
)
SELECT
    run_at, trade_id,
    coalesce(b.price = e.price AND b.quantity = e.quantity, false) AS is_matched,
    coalesce(abs(b.price - e.price) > 1.00, true) AS is_high
FROM (FROM seen WHERE source = 'broker') b FULL JOIN (FROM seen WHERE source = 'exchange') e USING (run_at, trade_id)
