-- The least-squares line from tradeable forecast to measurement, per asset.
WITH pairs AS (
    SELECT asset_id, value_kw AS x, measured_kw AS y
    FROM forecast_tradeable
    JOIN measured_quarter_hour USING (asset_id, delivery_start)
), lines AS (
    SELECT asset_id, if(count(DISTINCT x) > 1, covar_pop(x, y) / var_pop(x), 1) AS slope,
        avg(y) - slope * avg(x) AS intercept_kw
    FROM pairs
    GROUP BY asset_id
)
SELECT asset_id, count(*) AS pairs, slope, intercept_kw, sqrt(avg(pow(y - x, 2))) AS rmse_before_kw,
    sqrt(avg(pow(y - intercept_kw - slope * x, 2))) AS rmse_after_kw
FROM pairs
JOIN lines USING (asset_id)
GROUP BY asset_id, slope, intercept_kw
