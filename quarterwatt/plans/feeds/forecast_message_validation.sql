-- The status of every forecast message.
WITH versioned AS (
    SELECT *, CASE WHEN arrays[3][1] > 1e11 THEN arrays[3][1] ELSE arrays[3][1] * 1000 END AS millis
    FROM json_messages
    WHERE feed = 'forecast'
), checked AS (
    SELECT *,
        CASE
            WHEN NOT well_formed THEN 'malformed'
            WHEN asset_id IS NULL THEN 'no_asset'
            WHEN (len(arrays[1]) > 0 AND len(arrays[2]) = len(arrays[1])
                AND len(arrays[3]) = len(arrays[1]) AND len(arrays[4]) = len(arrays[1])
            ) IS NOT TRUE THEN 'bad_arrays'
            WHEN millis >= 0 AND millis < 253402300800000 AND millis % 900000 = 0 THEN 'ok'
            ELSE 'bad_version'
        END AS status
    FROM versioned
)
SELECT message_id, asset_id, CASE WHEN status = 'ok' THEN epoch_ms(millis::BIGINT) END AS version,
    status, EXISTS (SELECT 1 FROM technical_assets t WHERE t.asset_id = c.asset_id) AS known_asset
FROM checked c
