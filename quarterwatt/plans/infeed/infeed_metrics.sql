-- The headline infeed figures.
WITH portfolio AS (
    SELECT sqrt(avg(pow(forecast_kw - measured_kw, 2))) AS rmse, avg(measured_kw) AS mean_measured,
        max(best_of_infeed_kw) AS peak_kw, avg(best_of_infeed_kw) AS mean_kw
    FROM portfolio_infeed_by_type
    WHERE asset_type = 'ALL'
)
SELECT
    (SELECT if(mean_measured > 0, greatest(100 * (1 - rmse / mean_measured), 0), 0) FROM portfolio)
        AS forecast_accuracy,
    count(DISTINCT asset_id) AS total_assets, avg(best_of_infeed_kw) AS avg_best_of_infeed_kw,
    max(best_of_infeed_kw) AS max_asset_performance_kw,
    (SELECT peak_kw FROM portfolio) AS portfolio_peak_kw,
    (SELECT mean_kw FROM portfolio) AS portfolio_avg_kw
FROM best_of_infeed_job
