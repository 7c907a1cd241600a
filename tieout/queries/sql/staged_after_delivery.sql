-- The staged trades once the day's accepted files have been staged too.
-- uses: staged_trades, land_feeds_replace
WITH today AS (
    SELECT
        trade_id, upper(trim(symbol, ' ')) AS symbol, upper(trim(side, ' ')) AS side,
        quantity, price, traded_at, ingested_at, feed AS source
    FROM land_feeds_replace l
    WHERE quantity > 0 AND price > 0
        AND NOT EXISTS (FROM staged_trades s WHERE s.source = l.feed AND s.ingested_at >= l.ingested_at)
)
SELECT * FROM staged_trades ANTI JOIN today USING (source, trade_id)
UNION ALL
SELECT * FROM today
