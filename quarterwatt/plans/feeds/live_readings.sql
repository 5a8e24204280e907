-- The single readings of the usable live messages.
WITH pairs AS (
    SELECT v.message_id, v.asset_id, unnest(range(v.points)) AS point_no,
        unnest(arrays[1]) AS millis, unnest(arrays[2]) AS kw
    FROM live_message_validation v
    JOIN json_messages m ON m.feed = 'live' AND m.message_id = v.message_id
    WHERE v.status = 'ok'
)
SELECT message_id, point_no::INTEGER AS point_no, asset_id,
    epoch_ms(trunc(millis)::BIGINT) AS measured_at, kw
FROM pairs
WHERE kw >= 0 AND millis >= 0 AND millis < 253402300800000
