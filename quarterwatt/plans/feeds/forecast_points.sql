-- The points of the usable forecast messages.
WITH pairs AS (
    SELECT v.message_id, v.asset_id, v.version, unnest(range(len(arrays[1]))) AS point_no,
        unnest(arrays[1]) AS start, unnest(arrays[4]) AS value_kw
    FROM forecast_message_validation v
    JOIN json_messages m ON m.feed = 'forecast' AND m.message_id = v.message_id
    WHERE v.status = 'ok'
), timed AS (
    SELECT *, CASE WHEN start > 1e11 THEN start ELSE start * 1000 END AS millis FROM pairs
)
SELECT message_id, point_no::INTEGER AS point_no, asset_id, version,
    epoch_ms(millis::BIGINT) AS delivery_start, value_kw
FROM timed
WHERE value_kw IS NOT NULL AND millis >= 0 AND millis < 253402300800000 AND millis % 900000 = 0
