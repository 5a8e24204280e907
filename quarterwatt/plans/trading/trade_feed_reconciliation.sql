-- Own trades that the public feed lacks or reports differently.
WITH trades AS (
    SELECT * REPLACE (
        if(isnan(volume), NULL, volume) AS volume, if(isnan(price), NULL, price) AS price)
    FROM checked_trades
)
SELECT o.trade_id,
    CASE
        WHEN p.trade_id IS NULL THEN 'not_published'
        WHEN o.delivery_start IS DISTINCT FROM p.delivery_start
            OR o.delivery_end IS DISTINCT FROM p.delivery_end THEN 'delivery_differs'
        WHEN o.volume IS DISTINCT FROM p.volume THEN 'volume_differs'
        WHEN o.price IS DISTINCT FROM p.price THEN 'price_differs'
    END AS finding,
    o.volume AS own_volume, p.volume AS public_volume, o.price AS own_price, p.price AS public_price
FROM trades o
LEFT JOIN trades p ON p.feed = 'public' AND p.trade_id = o.trade_id
WHERE o.feed = 'private' AND finding IS NOT NULL
