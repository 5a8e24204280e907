-- Neighbouring readings that lie more than 30 minutes apart.
SELECT asset_id, measured_at AS silent_from,
    lead(measured_at) OVER (PARTITION BY asset_id ORDER BY measured_at) AS silent_until,
    (epoch_ms(silent_until) - epoch_ms(silent_from)) / 1000 AS silent_seconds
FROM live_readings
QUALIFY silent_seconds > 1800
