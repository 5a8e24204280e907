-- The imbalance and its cost per asset and quarter-hour.
SELECT asset_id, delivery_start, forecast_kw, coalesce(final_kw, measured_kw) AS actual_kw,
    if(abs(actual_kw - forecast_kw) < 1e-9, 0, actual_kw - forecast_kw) / 4000 AS imbalance_mwh,
    if(imbalance_mwh < 0, short_price, long_price) AS price_eur_mwh,
    coalesce(p.price_kind, 'missing') AS price_kind, abs(imbalance_mwh) * price_eur_mwh AS cost_eur
FROM best_of_infeed_priority
LEFT JOIN imbalance_price_series p USING (delivery_start)
WHERE forecast_kw IS NOT NULL AND actual_kw IS NOT NULL
