-- The first twenty prepared trades.
SELECT (row_number() OVER (ORDER BY trade_id))::INTEGER AS row_no, *
FROM trades_prepared
QUALIFY row_no <= 20
