-- Each trade of both feeds once, with its number of copies and its status.
WITH trades AS (
    SELECT 'private' AS feed, * FROM private_trades
    UNION ALL
    SELECT 'public', * FROM public_trades
), folded AS (
    SELECT *, count(*) AS copies FROM trades GROUP BY ALL
)
SELECT *,
    CASE
        WHEN side IS NULL OR lower(side) NOT IN ('buy', 'sell') THEN 'bad_side'
        WHEN delivery_start IS NULL OR delivery_end IS NULL
            OR epoch_us(delivery_start) % 900000000 <> 0
            OR epoch_us(delivery_end) - epoch_us(delivery_start) NOT IN (900000000, 3600000000)
            THEN 'bad_delivery'
        WHEN volume IS NULL OR NOT isfinite(volume) OR volume <= 0 THEN 'bad_volume'
        WHEN price IS NULL OR NOT isfinite(price) THEN 'bad_price'
        ELSE 'ok'
    END AS status
FROM folded
