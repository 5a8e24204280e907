-- The market's volume-weighted price per quarter-hour.
SELECT delivery_start, sum(price_eur_mwh * t.volume_mw) / sum(t.volume_mw) AS vwap_eur_mwh,
    sum(t.volume_mw) AS volume_mw, count(*) AS trades
FROM trades_to_quarter_hours t
WHERE feed = 'public'
GROUP BY delivery_start
