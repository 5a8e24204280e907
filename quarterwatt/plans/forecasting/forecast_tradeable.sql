-- The newest version made at least 15 minutes before delivery.
SELECT *
FROM forecast_versions
WHERE version <= delivery_start - INTERVAL 15 MINUTE
QUALIFY row_number() OVER (PARTITION BY asset_id, delivery_start ORDER BY version DESC) = 1
