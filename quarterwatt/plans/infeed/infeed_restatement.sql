-- The estimates that meter files issued after 31 March 2025 change.
WITH known_at_cutoff AS (
    SELECT asset_id, delivery_start, first(kw ORDER BY issued_on DESC, line_no DESC) AS old_final_kw
    FROM usable_meter_records JOIN asset_metering_points USING (metering_point_id)
    WHERE issued_on <= DATE '2025-03-31'
    GROUP BY asset_id, delivery_start
)
SELECT asset_id, delivery_start,
    timezone('Europe/Berlin', timezone('UTC', delivery_start))::DATE AS delivery_date,
    coalesce(old_final_kw, measured_kw, if(redispatched, 0, forecast_kw)) AS old_kw,
    CASE WHEN old_final_kw IS NOT NULL THEN 'final' WHEN measured_kw IS NOT NULL THEN 'measured'
        WHEN redispatched THEN 'redispatch' WHEN forecast_kw IS NOT NULL THEN 'forecast'
    END AS old_source,
    best_kw AS new_kw
FROM best_of_infeed_priority
LEFT JOIN known_at_cutoff USING (asset_id, delivery_start)
WHERE final_kw IS NOT NULL AND final_kw IS DISTINCT FROM old_final_kw
