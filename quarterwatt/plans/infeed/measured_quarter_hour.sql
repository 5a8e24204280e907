-- The mean of each quarter-hour with at least three readings.
SELECT asset_id,
    CASE WHEN asset_id LIKE '%WND%' THEN 'WND' WHEN asset_id LIKE '%SOL%' THEN 'SOL'
        ELSE 'UNKNOWN' END AS asset_type,
    time_bucket(INTERVAL 15 MINUTE, measured_at) AS delivery_start, avg(kw) AS measured_kw
FROM live_readings
GROUP BY ALL
HAVING count(*) >= 3
