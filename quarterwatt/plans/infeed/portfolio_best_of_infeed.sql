-- The portfolio's infeed per quarter-hour.
SELECT delivery_start, forecast_kw AS portfolio_forecast_kw, measured_kw AS portfolio_measured_kw,
    best_of_infeed_kw AS portfolio_best_of_infeed_kw, assets_contributing
FROM portfolio_infeed_by_type
WHERE asset_type = 'ALL'
