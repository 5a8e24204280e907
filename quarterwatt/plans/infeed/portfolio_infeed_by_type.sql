-- Infeed per quarter-hour, by asset type and over all types.
SELECT delivery_start, coalesce(asset_type, 'ALL') AS asset_type, sum(forecast_kw) AS forecast_kw,
    sum(measured_kw) AS measured_kw, sum(best_of_infeed_kw) AS best_of_infeed_kw,
    count(DISTINCT asset_id) AS assets_contributing
FROM best_of_infeed_job
GROUP BY delivery_start, ROLLUP (asset_type)
