-- A pair that comes first at both its ids is accepted, its rivals are dropped, and the rest compete again.
-- uses: orphan_pair_candidates
WITH RECURSIVE contest AS (
    SELECT broker_trade_id, exchange_trade_id, gap_us, false AS accepted FROM orphan_pair_candidates
    UNION ALL
    SELECT
        broker_trade_id, exchange_trade_id, gap_us,
        row_number() OVER (PARTITION BY broker_trade_id ORDER BY gap_us, exchange_trade_id) = 1
            AND row_number() OVER (PARTITION BY exchange_trade_id ORDER BY gap_us, broker_trade_id) = 1
    FROM (
        SELECT * FROM contest
        QUALIFY NOT bool_or(accepted) OVER (PARTITION BY broker_trade_id)
            AND NOT bool_or(accepted) OVER (PARTITION BY exchange_trade_id)
    )
)
SELECT * EXCLUDE (accepted) FROM contest WHERE accepted
