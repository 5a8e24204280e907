-- The portfolio forecast, with the sum over all versions as a control total.
WITH control AS (
    SELECT delivery_start, sum(value_kw) AS all_versions_kw
    FROM forecast_points
    SEMI JOIN live_asset_ids USING (asset_id)
    SEMI JOIN technical_assets USING (asset_id)
    GROUP BY delivery_start
)
SELECT delivery_start, sum(value_kw) AS portfolio_forecast_kw, count(*) AS assets, all_versions_kw
FROM asset_forecast
JOIN control USING (delivery_start)
GROUP BY delivery_start, all_versions_kw
