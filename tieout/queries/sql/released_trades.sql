-- uses: staged_after_delivery, quarantined_trades
SELECT * FROM staged_after_delivery ANTI JOIN quarantined_trades USING (trade_id)
