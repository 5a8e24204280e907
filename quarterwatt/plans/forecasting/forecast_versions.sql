-- One value per asset, quarter-hour and version that was made in time.
SELECT asset_id, delivery_start, version, value_kw
FROM forecast_points
WHERE version <= delivery_start
QUALIFY row_number() OVER (
    PARTITION BY asset_id, delivery_start, version ORDER BY message_id DESC, point_no DESC) = 1
