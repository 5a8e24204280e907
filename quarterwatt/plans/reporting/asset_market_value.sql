-- The market value of each asset's production per local month.
SELECT asset_id,
    date_trunc('month', timezone('Europe/Berlin', timezone('UTC', delivery_start)))::DATE
        AS month_start,
    sum(best_kw / 4000) AS production_mwh, sum(best_kw / 4000 * vwap_eur_mwh) AS market_value_eur,
    if(production_mwh > 0, market_value_eur / production_mwh, NULL) AS capture_price_eur_mwh,
    avg(vwap_eur_mwh) AS base_price_eur_mwh,
    sum(if(vwap_eur_mwh < -1e-9, best_kw / 4000, 0)) AS negative_price_mwh
FROM best_of_infeed_priority
JOIN market_vwap USING (delivery_start)
GROUP BY asset_id, month_start
