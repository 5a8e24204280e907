-- The first fifty rows of the asset forecast.
SELECT (row_number() OVER (ORDER BY asset_id, delivery_start))::INTEGER AS row_no, *
FROM asset_forecast
QUALIFY row_no <= 50
