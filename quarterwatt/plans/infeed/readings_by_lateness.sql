-- Each reading with its quarter-hour, and whether it came over 30 minutes after that ended.
SELECT asset_id, kw, time_bucket(INTERVAL 15 MINUTE, measured_at) AS delivery_start,
    received_at > delivery_start + INTERVAL 45 MINUTE AS late
FROM live_readings
JOIN live_messages USING (message_id)
