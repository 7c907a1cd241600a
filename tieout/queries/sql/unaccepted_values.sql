-- uses: staged_trades
SELECT source, 'symbol' AS column_name, symbol AS bad_value, count(*) AS row_count
FROM staged_trades WHERE symbol NOT IN (FROM listed_symbols) GROUP BY ALL
UNION ALL
SELECT source, 'side', side, count(*)
FROM staged_trades WHERE side NOT IN ('BUY', 'SELL') GROUP BY ALL
