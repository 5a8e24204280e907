-- The larger of forecast and measurement per asset and quarter-hour.
WITH paired AS (
    SELECT asset_id, delivery_start, greatest(coalesce(value_kw, 0), 0) AS forecast_kw,
        greatest(coalesce(measured_kw, 0), 0) AS measured_kw
    FROM asset_forecast
    FULL JOIN measured_quarter_hour USING (asset_id, delivery_start)
)
SELECT asset_id,
    CASE WHEN asset_id LIKE '%WND%' THEN 'WND' WHEN asset_id LIKE '%SOL%' THEN 'SOL'
        ELSE 'UNKNOWN' END AS asset_type,
    delivery_start, forecast_kw, measured_kw,
    greatest(forecast_kw, measured_kw) AS best_of_infeed_kw,
    if(measured_kw - forecast_kw > 1e-9 OR NOT EXISTS (SELECT 1 FROM asset_forecast),
        'measured', 'forecast') AS data_source
FROM paired
