-- Rounded energy and money per asset and quarter-hour, at the earliest traded price.
WITH priced AS (
    SELECT *, forecast_kw / 4000 AS expected, best_of_infeed_kw / 4000 AS produced,
        coalesce((SELECT price_eur_mwh FROM mean_trade_price ORDER BY delivery_start LIMIT 1), 50)
            AS market_price
    FROM best_of_infeed_job
), exact AS (
    SELECT *, produced * market_price AS revenue, 50 * abs(expected - produced) AS penalty
    FROM priced
)
SELECT asset_id, coalesce(asset_name, asset_id) AS asset_name, delivery_start,
    hour(timezone('Europe/Berlin', timezone('UTC', delivery_start)))::INTEGER AS local_hour,
    forecast_kw,
    round_even(round(best_of_infeed_kw * 100, 7), 0) / 100 AS actual_kw,
    round_even(round(expected * 10000, 5), 0) / 10000 AS forecast_mwh,
    round_even(round(produced * 10000, 5), 0) / 10000 AS actual_mwh,
    round_even(round(market_price * 100, 7), 0) / 100 AS market_price_eur_mwh,
    round_even(round(revenue * 100, 7), 0) / 100 AS revenue_eur,
    round_even(round(penalty * 100, 7), 0) / 100 AS imbalance_cost_eur,
    round_even(round((revenue - penalty) * 100, 7), 0) / 100 AS net_revenue_eur,
    if(asset_id LIKE '%WND%', 'Wind', 'Solar') AS asset_type,
    coalesce(capacity_mw, 0) AS capacity_mw
FROM exact
LEFT JOIN asset_dimension USING (asset_id)
