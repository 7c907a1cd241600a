-- uses: judged_lines, staged_trades, break_report
WITH withheld AS (
    FROM judged_lines QUALIFY violation IS NULL AND count(violation) OVER (PARTITION BY feed, file_name) > 0
),
resends AS (
    SELECT
        feed, file_name, w.trade_id,
        bool_and(w.price = s.price AND w.quantity = s.quantity) FILTER (w.quantity > 0 AND w.price > 0) AS agrees
    FROM withheld w LEFT JOIN staged_trades s ON s.trade_id = w.trade_id AND s.source <> w.feed
    GROUP BY ALL
)
SELECT
    feed, file_name,
    count(DISTINCT trade_id) AS withheld_trades,
    count(DISTINCT trade_id) FILTER (agrees AND break_type = 'MISSING_FROM_' || upper(feed)) AS awaited_trades,
    count(DISTINCT trade_id) FILTER (agrees AND break_category = 'PRICE/QTY') AS disputed_trades
FROM resends LEFT JOIN break_report USING (trade_id)
GROUP BY feed, file_name
