-- uses: valid_trades
WITH states AS (
    SELECT DISTINCT ON (source, trade_id, ingested_at) *
    FROM valid_trades
    WHERE ingested_at IS NOT NULL
    ORDER BY source, trade_id, ingested_at, price DESC, quantity DESC
),
changes AS (
    SELECT * FROM states
    QUALIFY (price, quantity) IS DISTINCT FROM
        lag((price, quantity)) OVER (PARTITION BY source, trade_id ORDER BY ingested_at)
)
SELECT
    source, trade_id, (row_number() OVER in_order)::INTEGER AS version_no, price, quantity,
    ingested_at AS valid_from, lead(ingested_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY source, trade_id ORDER BY ingested_at)
