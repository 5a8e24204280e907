-- The error of every forecast version that has a measurement.
SELECT asset_type, floor(epoch(delivery_start - version) / 3600)::INTEGER AS lead_hours,
    value_kw - measured_kw AS error_kw
FROM forecast_versions
JOIN measured_quarter_hour USING (asset_id, delivery_start)
