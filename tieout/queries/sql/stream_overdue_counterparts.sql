-- uses: first_arrivals
WITH seen AS (
    SELECT
        trade_id,
        TIMESTAMP '2024-03-29 16:30:00' AS as_of,
        if(broker_seen <= as_of, broker_seen, NULL) AS b,
        if(exchange_seen <= as_of, exchange_seen, NULL) AS e
    FROM first_arrivals
)
SELECT
    trade_id,
    if(b = least(b, e), 'broker', 'exchange') AS first_source,
    least(b, e) AS first_seen,
    if(first_source = 'broker', e, b) AS counterpart_seen
FROM seen
WHERE coalesce(counterpart_seen, as_of) > first_seen + INTERVAL 4 HOURS
