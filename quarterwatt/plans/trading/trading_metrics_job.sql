-- Trading figures per reporting group.
SELECT asset_id, coalesce(sum(revenue_eur), 0) AS revenue_eur,
    coalesce(sum(signed_volume), 0) AS net_volume_mw, count(*) AS num_trades,
    coalesce(sum(volume_mw), 0) AS total_volume_mw,
    sum(price_eur_mwh * volume_mw) / nullif(sum(volume_mw) FILTER (price_eur_mwh IS NOT NULL), 0)
        AS vwap_eur_mwh
FROM trades_prepared
GROUP BY asset_id
