-- uses: break_report
WITH exported AS (
    SELECT 'all' AS selection, * FROM break_report
    UNION ALL SELECT 'high', * FROM break_report WHERE priority = 'HIGH'
    UNION ALL SELECT 'missing_one_symbol', * FROM break_report WHERE break_category = 'MISSING' AND symbol = 'ZORVAK'
)
SELECT
    selection,
    count(trade_id) AS row_count,
    count(DISTINCT trade_id) AS trade_ids,
    coalesce(sum(broker_value), 0)::DECIMAL(38, 2) AS total_broker_value,
    coalesce(sum(difference), 0)::DECIMAL(38, 2) AS total_difference
FROM (VALUES ('all'), ('high'), ('missing_one_symbol'), ('nothing')) selections (selection)
LEFT JOIN exported USING (selection)
GROUP BY selection
