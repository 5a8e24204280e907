-- The status of every live message.
SELECT message_id, coalesce(m.asset_id, entity_id) AS asset_id,
    CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\n\r\f\v]*') THEN 'empty'
        WHEN NOT well_formed THEN 'malformed'
        WHEN coalesce(m.asset_id, entity_id) IS NULL THEN 'no_asset'
        WHEN coalesce(len(arrays), 0) < 2 THEN 'too_few_arrays'
        WHEN coalesce(len(arrays[1]), 0) = 0 OR coalesce(len(arrays[2]), 0) = 0 THEN 'empty_arrays'
        WHEN len(arrays[1]) <> len(arrays[2]) THEN 'length_mismatch'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN len(arrays[1]) ELSE 0 END::INTEGER AS points
FROM json_messages m
WHERE feed = 'live'
