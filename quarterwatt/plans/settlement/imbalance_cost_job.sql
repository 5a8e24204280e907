-- Imbalance totals per asset and over all assets.
SELECT if(grouping(asset_id) = 0, 'asset', 'portfolio') AS scope,
    coalesce(asset_id, 'ALL') AS asset_id, count(*) AS quarter_hours,
    coalesce(sum(-imbalance_mwh) FILTER (imbalance_mwh < 0), 0) AS short_mwh,
    coalesce(sum(imbalance_mwh) FILTER (imbalance_mwh > 0), 0) AS long_mwh,
    sum(i.cost_eur) AS cost_eur,
    coalesce(sum(i.cost_eur) FILTER (price_kind = 'estimate'), 0) AS estimated_cost_eur,
    coalesce(sum(abs(imbalance_mwh)) FILTER (price_kind = 'missing'), 0) AS unpriced_mwh
FROM imbalance_quarter_hour i
GROUP BY ROLLUP (asset_id)
