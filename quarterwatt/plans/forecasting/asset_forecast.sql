-- The latest forecast of the known assets that the live feed names.
SELECT *
FROM forecast_latest
SEMI JOIN live_asset_ids USING (asset_id)
SEMI JOIN technical_assets USING (asset_id)
