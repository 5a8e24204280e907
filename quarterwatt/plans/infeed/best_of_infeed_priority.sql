-- Meter value, else measurement, else 0 when turned off, else forecast.
WITH metered AS (
    SELECT asset_id, delivery_start, final_kw
    FROM final_production_upsert JOIN asset_metering_points USING (metering_point_id)
), turned_off AS (
    SELECT asset_id, delivery_start, redispatched AS flagged
    FROM redispatch_flag_series JOIN asset_metering_points USING (metering_point_id)
    WHERE redispatched
), expected AS (
    SELECT asset_id, delivery_start, greatest(value_kw, 0) AS forecast_kw FROM forecast_latest
)
SELECT asset_id, delivery_start, final_kw, measured_kw, forecast_kw,
    flagged IS NOT NULL AS redispatched,
    CASE WHEN final_kw IS NOT NULL THEN final_kw WHEN measured_kw IS NOT NULL THEN measured_kw
        WHEN flagged THEN 0 ELSE forecast_kw END AS best_kw,
    CASE WHEN final_kw IS NOT NULL THEN 'final' WHEN measured_kw IS NOT NULL THEN 'measured'
        WHEN flagged THEN 'redispatch' ELSE 'forecast' END AS data_source
FROM metered
FULL JOIN measured_quarter_hour USING (asset_id, delivery_start)
FULL JOIN expected USING (asset_id, delivery_start)
FULL JOIN turned_off USING (asset_id, delivery_start)
