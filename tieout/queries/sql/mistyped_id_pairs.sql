-- Two forms are at most one slip apart if they have the same head and tail around at most one code point each.
-- uses: missing_trades
WITH forms AS (
    SELECT DISTINCT
        trade_id, break_type, translate(trade_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM missing_trades
),
cuts AS (
    SELECT *, left(plain, cut) AS head, unnest([substr(plain, cut + 1), substr(plain, cut + 2)]) AS tail
    FROM (SELECT *, unnest(range(length(plain) + 1)) AS cut FROM forms WHERE plain <> '')
)
SELECT DISTINCT b.trade_id AS broker_trade_id, e.trade_id AS exchange_trade_id, if(b.plain = e.plain, 0, 1) AS distance
FROM cuts b JOIN cuts e USING (head, tail)
WHERE b.break_type = 'MISSING_FROM_EXCHANGE' AND e.break_type = 'MISSING_FROM_BROKER'
