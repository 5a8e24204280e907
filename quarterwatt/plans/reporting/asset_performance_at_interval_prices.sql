-- The report's figures per asset, with revenue at each quarter-hour's own traded price.
WITH own_prices AS (
    SELECT delivery_start, sum(volume_mw * price_eur_mwh) / sum(volume_mw) AS price_eur_mwh
    FROM trades_to_quarter_hours
    WHERE feed = 'private'
    GROUP BY delivery_start
), exact AS (
    SELECT asset_id, best_of_infeed_kw / 4000 * coalesce(price_eur_mwh, 50) AS revenue,
        revenue - 50 * abs(forecast_kw / 4000 - best_of_infeed_kw / 4000) AS net,
        if(price_eur_mwh IS NULL, best_of_infeed_kw / 4000, 0) AS unpriced
    FROM best_of_infeed_job
    LEFT JOIN own_prices USING (delivery_start)
), sums AS (
    SELECT asset_id, round(fsum(round_even(round(revenue * 100, 7), 0) / 100), 2) AS revenue,
        round(fsum(round_even(round(net * 100, 7), 0) / 100), 2) AS net,
        sum(unpriced) AS default_priced_mwh
    FROM exact
    GROUP BY asset_id
)
SELECT p.* REPLACE (revenue AS total_revenue_eur, net AS net_revenue_eur), default_priced_mwh
FROM performance_report_job p
JOIN sums USING (asset_id)
