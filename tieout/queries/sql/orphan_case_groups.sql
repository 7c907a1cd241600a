-- uses: missing_trades, orphan_pair_candidates
WITH RECURSIVE links AS (
    SELECT broker_trade_id AS one, exchange_trade_id AS other FROM orphan_pair_candidates
    UNION ALL SELECT exchange_trade_id, broker_trade_id FROM orphan_pair_candidates
),
reach AS (
    SELECT trade_id, break_type, trade_id AS reached FROM missing_trades
    UNION
    SELECT trade_id, break_type, other FROM reach JOIN links ON one = reached
)
SELECT
    *,
    count(*) FILTER (break_type = 'MISSING_FROM_EXCHANGE') OVER (PARTITION BY case_id) AS broker_ids,
    count(*) FILTER (break_type = 'MISSING_FROM_BROKER') OVER (PARTITION BY case_id) AS exchange_ids
FROM (SELECT trade_id, break_type, min(reached) AS case_id FROM reach GROUP BY ALL)
