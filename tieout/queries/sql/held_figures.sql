-- uses: staged_trades, break_report
-- staged as: quarantined_trades
SELECT count(DISTINCT trade_id) AS held_ids, count(*) AS held_rows, (SELECT count(*) FROM break_report) AS held_breaks
FROM staged_trades
