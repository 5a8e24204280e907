-- The newest version per asset and quarter-hour.
SELECT *
FROM forecast_versions
QUALIFY row_number() OVER (PARTITION BY asset_id, delivery_start ORDER BY version DESC) = 1
