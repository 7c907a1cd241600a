-- uses: staged_trades
WITH signed AS (
    SELECT *, if(side = 'BUY', quantity, -quantity) AS bought, -bought * price::DECIMAL(21, 2) AS cash
    FROM staged_trades
    WHERE side IN ('BUY', 'SELL')
)
SELECT
    symbol, traded_at::DATE AS trade_date,
    sum(if(source = 'broker', bought, 0))::BIGINT AS broker_net_qty,
    sum(if(source = 'exchange', bought, 0))::BIGINT AS exchange_net_qty,
    broker_net_qty - exchange_net_qty AS qty_gap,
    sum(if(source = 'broker', cash, 0)) AS broker_net_cash,
    sum(if(source = 'exchange', cash, 0)) AS exchange_net_cash,
    broker_net_cash - exchange_net_cash AS cash_gap
FROM signed
GROUP BY symbol, trade_date
HAVING qty_gap <> 0 OR cash_gap <> 0
