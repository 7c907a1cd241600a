-- uses: judged_lines
SELECT feed, trade_id, symbol, side, quantity, price, traded_at, TIMESTAMP '2024-03-29 16:30:00' AS ingested_at
FROM judged_lines
QUALIFY count(violation) OVER (PARTITION BY feed, file_name) = 0
