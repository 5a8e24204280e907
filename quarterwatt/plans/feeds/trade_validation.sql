-- The status of every trade.
SELECT feed, trade_id, copies, status FROM checked_trades
