-- Each delivered line with its typed fields and the first rule that it breaks.
WITH typed AS (
    SELECT
        line_id, feed, file_name, string_split(line_text, ',') AS f,
        f[1] AS trade_id, f[2] AS symbol, f[3] AS side,
        CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(f[5] AS DECIMAL(38, 2)) AS DECIMAL(10, 2))
        END AS price,
        CASE WHEN f[6] >= '0001' AND regexp_full_match(f[6], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN TRY_CAST(f[6] AS TIMESTAMP)
        END AS traded_at
    FROM inbound_lines
)
SELECT
    * EXCLUDE (f),
    CASE
        WHEN feed NOT IN ('broker', 'exchange') THEN 'BAD_FEED'
        WHEN len(f) <> 6 THEN 'FIELD_COUNT'
        WHEN list_contains(f, '') THEN 'EMPTY_FIELD'
        WHEN length(trade_id) > 36 OR length(symbol) > 10 OR length(side) > 4 THEN 'TOO_LONG'
        WHEN quantity IS NULL THEN 'BAD_QUANTITY'
        WHEN price IS NULL THEN 'BAD_PRICE'
        WHEN traded_at IS NULL THEN 'BAD_TIME'
    END AS violation
FROM typed
