-- The headline figures of the forecast.
SELECT (SELECT count(DISTINCT asset_id) FROM asset_forecast) AS total_assets,
    max(portfolio_forecast_kw) / 1000 AS portfolio_peak_mw,
    avg(portfolio_forecast_kw) / 1000 AS portfolio_avg_mw
FROM forecast_job
