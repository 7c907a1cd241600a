-- uses: raw_trades, land_feeds_replace
SELECT source AS feed, * EXCLUDE (source) FROM raw_trades
UNION ALL
SELECT * FROM land_feeds_replace
