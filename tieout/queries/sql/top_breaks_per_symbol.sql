-- uses: trade_outcomes
SELECT
    symbol, (row_number() OVER (PARTITION BY symbol ORDER BY sum(exposure) DESC, trade_id))::INTEGER AS place,
    trade_id, count(*) AS break_count, sum(exposure) AS total_exposure
FROM trade_outcomes
WHERE outcome <> 'MATCHED'
GROUP BY symbol, trade_id
QUALIFY place <= 3
