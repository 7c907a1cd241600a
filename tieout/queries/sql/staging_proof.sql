-- uses: valid_trades, staged_trades, rejected_trades
WITH fates AS (
    SELECT source, 'STAGED' AS fate, quantity, price FROM staged_trades
    UNION ALL
    SELECT source, reason, quantity, price FROM rejected_trades
    UNION ALL
    SELECT source, 'SUPERSEDED', quantity, price
    FROM valid_trades ANTI JOIN staged_trades USING (source, trade_id, ingested_at)
    WHERE ingested_at IS NOT NULL
)
SELECT
    source, fate,
    count(*) AS row_count,
    sum(quantity)::BIGINT AS total_quantity,
    CAST(sum(price::DECIMAL(21, 2) * quantity) AS DECIMAL(38, 2)) AS total_value
FROM fates
GROUP BY source, fate
