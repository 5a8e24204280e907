-- How far each asset's forecast versions of a local day reach.
SELECT asset_id, timezone('Europe/Berlin', timezone('UTC', version))::DATE AS local_date,
    count(DISTINCT version) AS versions,
    count(DISTINCT version) FILTER (delivery_start >= version + INTERVAL 48 HOUR) AS full_versions,
    max(epoch(delivery_start) - epoch(version)) / 3600 AS longest_reach_hours,
    max(delivery_start) AS last_start
FROM forecast_points
GROUP BY ALL
