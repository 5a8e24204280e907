-- Own buys and sells per local hour of delivery.
SELECT hour(timezone('Europe/Berlin', timezone('UTC', delivery_start)))::INTEGER AS local_hour,
    count(*) FILTER (lower(side) = 'buy') AS buy_trades,
    count(*) FILTER (lower(side) = 'sell') AS sell_trades
FROM private_trades
WHERE delivery_start IS NOT NULL AND lower(side) IN ('buy', 'sell')
GROUP BY local_hour
