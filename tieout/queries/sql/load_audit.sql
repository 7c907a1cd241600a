-- uses: raw_trades
WITH marked AS (
    SELECT
        *,
        quantity > 0 AND price > 0 AS is_valid,
        min(ingested_at) FILTER (quantity > 0 AND price > 0) OVER (PARTITION BY source, trade_id) AS first_load
    FROM raw_trades
    WHERE ingested_at IS NOT NULL
)
SELECT
    source, ingested_at,
    count(*) AS row_count,
    count(*) FILTER (is_valid) AS valid_rows,
    count(DISTINCT trade_id) FILTER (is_valid AND ingested_at = first_load) AS new_ids,
    count(DISTINCT trade_id) FILTER (is_valid AND ingested_at > first_load) AS replaced_ids,
    count(*) FILTER (is_valid AND traded_at::DATE < ingested_at::DATE) AS late_rows,
    sum(if(is_valid, quantity, 0))::BIGINT AS total_quantity,
    sum(if(is_valid, price::DECIMAL(21, 2) * quantity, 0)) AS total_value
FROM marked
GROUP BY ALL
