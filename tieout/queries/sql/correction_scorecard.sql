-- uses: trade_version_history
WITH sides AS (
    SELECT
        source, trade_id,
        arg_min({'price': price, 'quantity': quantity}, version_no) AS at_first,
        arg_max({'price': price, 'quantity': quantity}, version_no) AS at_last
    FROM trade_version_history
    GROUP BY ALL
),
disputes AS (
    SELECT
        CASE
            WHEN b.at_first = e.at_first THEN 'BROKEN_BY_CORRECTION'
            WHEN b.at_last <> e.at_last THEN 'UNSETTLED'
            WHEN e.at_first = e.at_last THEN 'BROKER_CORRECTED'
            WHEN b.at_first = b.at_last THEN 'EXCHANGE_CORRECTED'
            ELSE 'BOTH_CORRECTED'
        END AS course,
        if(b.at_first = e.at_first, b.at_last, b.at_first) AS broker,
        if(b.at_first = e.at_first, e.at_last, e.at_first) AS exchange
    FROM (FROM sides WHERE source = 'broker') b JOIN (FROM sides WHERE source = 'exchange') e USING (trade_id)
)
SELECT
    CASE
        WHEN broker.quantity = exchange.quantity THEN 'PRICE_MISMATCH'
        WHEN broker.price = exchange.price THEN 'QTY_MISMATCH'
        ELSE 'PRICE_AND_QTY_MISMATCH'
    END AS break_type,
    course, count(*) AS trade_count
FROM disputes
WHERE broker <> exchange
GROUP BY ALL
