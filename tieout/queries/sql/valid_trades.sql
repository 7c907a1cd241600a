-- Every valid raw row, cleaned, whether or not it is stamped or superseded.
-- uses: raw_trades
SELECT * REPLACE (upper(trim(symbol, ' ')) AS symbol, upper(trim(side, ' ')) AS side)
FROM raw_trades
WHERE quantity > 0 AND price > 0
