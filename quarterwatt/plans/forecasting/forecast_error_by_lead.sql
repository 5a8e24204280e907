-- Error figures per asset type and hours ahead.
SELECT asset_type, lead_hours, count(*) AS pairs, avg(error_kw) AS bias_kw,
    avg(abs(error_kw)) AS mae_kw, sqrt(avg(error_kw * error_kw)) AS rmse_kw
FROM forecast_errors
GROUP BY asset_type, lead_hours
