-- What the eight stored datasets hold per local date.
WITH stored AS (
    SELECT 'live_readings' AS dataset, measured_at AS moment FROM live_readings
    UNION ALL SELECT 'forecast_points', delivery_start FROM forecast_points
    UNION ALL SELECT 'final_production_upsert', delivery_start FROM final_production_upsert
    UNION ALL SELECT 'redispatch_flag_series', delivery_start FROM redispatch_flag_series
    UNION ALL SELECT 'compensation_price_series', delivery_start FROM compensation_price_series
    UNION ALL SELECT 'imbalance_price_series', delivery_start FROM imbalance_price_series
    UNION ALL SELECT feed || '_trades', delivery_start FROM checked_trades WHERE status = 'ok'
)
SELECT dataset, timezone('Europe/Berlin', timezone('UTC', moment))::DATE AS delivery_date,
    count(*) AS row_count, min(moment) AS first_time, max(moment) AS last_time
FROM stored
GROUP BY ALL
