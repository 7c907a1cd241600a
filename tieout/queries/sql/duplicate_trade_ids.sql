-- uses: staged_trades
SELECT source, trade_id, count(*) AS row_count, count(DISTINCT (symbol, side, quantity, price, traded_at)) AS variants
FROM staged_trades
GROUP BY ALL
HAVING count(*) > 1
