-- The plain mean price of own trades per delivery start.
SELECT delivery_start, avg(price) AS price_eur_mwh, count(*) AS trades
FROM private_trades
WHERE delivery_start IS NOT NULL AND isfinite(price)
GROUP BY delivery_start
