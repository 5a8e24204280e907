-- Forecast versions due and received per asset and local day.
WITH sent AS (
    SELECT asset_id, version, timezone('Europe/Berlin', timezone('UTC', version))::DATE AS day
    FROM forecast_message_validation
    WHERE status = 'ok'
), due AS (
    SELECT asset_id, unnest((SELECT list(DISTINCT day) FROM sent)) AS day FROM technical_latest
)
SELECT asset_id, day AS local_date,
    (epoch_ms(timezone('Europe/Berlin', (day + 1)::TIMESTAMP))
        - epoch_ms(timezone('Europe/Berlin', day::TIMESTAMP))) // 900000 AS expected_versions,
    count(DISTINCT version) AS received_versions,
    expected_versions - received_versions AS missing_versions,
    count(version) - received_versions AS repeated_messages
FROM due
LEFT JOIN sent USING (asset_id, day)
GROUP BY asset_id, day
