-- The tradeable forecast on each asset's fitted line, or unchanged where there is none.
SELECT asset_id, delivery_start, value_kw,
    coalesce(intercept_kw + slope * value_kw, value_kw) AS calibrated_kw
FROM forecast_tradeable
LEFT JOIN forecast_calibration USING (asset_id)
