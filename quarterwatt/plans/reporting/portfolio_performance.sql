-- The report's figures for the portfolio.
WITH sums AS (
    SELECT count(DISTINCT asset_id) AS assets,
        (SELECT sum(capacity_mw) FROM performance_report_job) AS capacity,
        fsum(forecast_mwh) AS f, fsum(actual_mwh) AS a, fsum(revenue_eur) AS revenue,
        fsum(imbalance_cost_eur) AS penalty, fsum(net_revenue_eur) AS net,
        min(market_price_eur_mwh) AS price,
        count(DISTINCT timezone('Europe/Berlin', timezone('UTC', delivery_start))::DATE) AS days
    FROM performance_rows
), rated AS (
    SELECT *, if(f > 0, 100 * (1 - abs(f - a) / f), 0) AS accuracy,
        if(capacity > 0, 100 * a / (capacity * 24 * days), 0) AS factor
    FROM sums
    WHERE assets > 0
)
SELECT assets AS total_assets, capacity AS total_capacity_mw,
    round_even(round(f * 100, 7), 0) / 100 AS total_forecast_mwh,
    round_even(round(a * 100, 7), 0) / 100 AS total_actual_mwh,
    round_even(round(accuracy * 10, 8), 0) / 10 AS portfolio_accuracy_pct,
    round_even(round(factor * 10, 8), 0) / 10 AS portfolio_capacity_factor_pct,
    round(revenue, 2) AS total_revenue_eur, round(penalty, 2) AS total_imbalance_cost_eur,
    round(net, 2) AS net_revenue_eur, price AS avg_market_price,
    (SELECT avg(forecast_accuracy_pct) FROM performance_report_job) AS mean_asset_accuracy_pct,
    (SELECT avg(capacity_factor_pct) FROM performance_report_job) AS mean_asset_capacity_factor_pct
FROM rated
