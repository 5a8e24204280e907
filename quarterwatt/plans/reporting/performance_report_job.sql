-- The report's figures per asset.
WITH sums AS (
    SELECT asset_id, asset_name, asset_type, capacity_mw, fsum(forecast_mwh) AS f,
        fsum(actual_mwh) AS a, fsum(revenue_eur) AS revenue, fsum(imbalance_cost_eur) AS penalty,
        fsum(net_revenue_eur) AS net,
        count(DISTINCT timezone('Europe/Berlin', timezone('UTC', delivery_start))::DATE) AS days,
        if(f > 0, 100 * (1 - abs(f - a) / f), 0) AS accuracy,
        if(capacity_mw > 0, 100 * a / (capacity_mw * 24 * days), 0) AS factor
    FROM performance_rows
    GROUP BY asset_id, asset_name, asset_type, capacity_mw
)
SELECT asset_id, asset_name, asset_type, capacity_mw,
    round_even(round(f * 100, 7), 0) / 100 AS total_forecast_mwh,
    round_even(round(a * 100, 7), 0) / 100 AS total_actual_mwh,
    round(revenue, 2) AS total_revenue_eur, round(penalty, 2) AS imbalance_cost_eur,
    round(net, 2) AS net_revenue_eur,
    round_even(round(accuracy * 10, 8), 0) / 10 AS forecast_accuracy_pct,
    round_even(round(factor * 10, 8), 0) / 10 AS capacity_factor_pct
FROM sums
