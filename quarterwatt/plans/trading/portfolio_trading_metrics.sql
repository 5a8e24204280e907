-- Trading figures of the whole portfolio.
SELECT coalesce(sum(revenue_eur), 0) AS total_revenue_eur, count(*) AS total_trades,
    coalesce(sum(signed_volume), 0) AS net_traded_volume_mw,
    sum(price_eur_mwh * volume_mw) / nullif(sum(volume_mw) FILTER (price_eur_mwh IS NOT NULL), 0)
        AS portfolio_vwap,
    count(*) FILTER (side = 'buy') AS buy_trades, count(*) FILTER (side = 'sell') AS sell_trades,
    coalesce(sum(volume_mw), 0) AS total_volume_mw,
    coalesce(sum(revenue_eur) FILTER (side = 'buy'), 0) AS buy_revenue_eur,
    coalesce(sum(revenue_eur) FILTER (side = 'sell'), 0) AS sell_revenue_eur,
    coalesce(sum(volume_mw) FILTER (side = 'buy'), 0) AS buy_volume_mw,
    coalesce(sum(volume_mw) FILTER (side = 'sell'), 0) AS sell_volume_mw,
    CASE WHEN net_traded_volume_mw > 1e-6 THEN 'Long' WHEN net_traded_volume_mw < -1e-6 THEN 'Short'
        ELSE 'Balanced' END AS position_label
FROM trades_prepared
