-- uses: staged_trades, matched_trades, mismatched_trades, missing_trades, break_report, match_summary, sla_report
-- staged as: valid_trades
SELECT 'staged_broker' AS relation_name, count(*) AS row_count, count(DISTINCT trade_id) AS trade_ids
FROM staged_trades WHERE source = 'broker'
UNION ALL SELECT 'staged_exchange', count(*), count(DISTINCT trade_id) FROM staged_trades WHERE source = 'exchange'
UNION ALL SELECT 'matched_trades', count(*), count(DISTINCT trade_id) FROM matched_trades
UNION ALL SELECT 'mismatched_trades', count(*), count(DISTINCT trade_id) FROM mismatched_trades
UNION ALL SELECT 'missing_trades', count(*), count(DISTINCT trade_id) FROM missing_trades
UNION ALL SELECT 'break_report', count(*), count(DISTINCT trade_id) FROM break_report
UNION ALL SELECT 'match_summary', count(*), NULL FROM match_summary
UNION ALL SELECT 'sla_report', count(*), count(DISTINCT trade_id) FROM sla_report
