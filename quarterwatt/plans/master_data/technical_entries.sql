-- The distinct snapshot entries that name an asset, flattened.
SELECT DISTINCT asset_id,
    try_strptime(file_name, 'technical_data_%Y-%m-%dT%H%M%SZ.json') AS snapshot_at,
    asset_name, asset_type, asset_status,
    if(isnan(asset_location.latitude), NULL, asset_location.latitude) AS latitude,
    if(isnan(asset_location.longitude), NULL, asset_location.longitude) AS longitude,
    if(isnan(technical_attributes.capacity_kw), NULL, technical_attributes.capacity_kw)
        AS capacity_kw,
    technical_attributes.panel_type, technical_attributes.tracking_type,
    technical_attributes.turbine_model, technical_attributes.turbine_count,
    technical_attributes.hub_height_meters, technical_attributes.commissioning_date,
    asset_owner.name AS owner_name, line_no
FROM technical_assets
WHERE asset_id <> '' AND snapshot_at IS NOT NULL
    AND regexp_full_match(file_name, 'technical_data_\d{4}-\d\d-\d\dT\d{6}Z\.json')
