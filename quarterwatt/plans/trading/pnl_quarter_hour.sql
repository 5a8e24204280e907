-- The firm's trading result per quarter-hour.
SELECT delivery_start, sum(if(side = 'sell', energy_mwh * price_eur_mwh, 0)) AS sell_eur,
    sum(if(side = 'buy', energy_mwh * price_eur_mwh, 0)) AS buy_eur, sell_eur - buy_eur AS pnl_eur,
    sum(if(side = 'sell', volume_mw, -volume_mw)) AS net_sold_mw, count(*) AS trades
FROM trades_to_quarter_hours
WHERE feed = 'private'
GROUP BY delivery_start
