-- The firm's price against the market's.
WITH own AS (
    SELECT delivery_start, sum(price_eur_mwh * volume_mw) / sum(volume_mw) AS price,
        sum(volume_mw) AS volume
    FROM trades_to_quarter_hours
    WHERE feed = 'private'
    GROUP BY delivery_start
)
SELECT delivery_start, price AS own_vwap_eur_mwh, coalesce(volume, 0) AS own_volume_mw,
    vwap_eur_mwh AS market_vwap_eur_mwh, coalesce(volume_mw, 0) AS market_volume_mw,
    price - vwap_eur_mwh AS spread_eur_mwh
FROM own
FULL JOIN market_vwap USING (delivery_start)
