-- The messages of both feeds, with the payload as JSON where it has the documented types.
WITH messages AS (
    SELECT 'live' AS feed, 'entity_id' AS second_id, * FROM live_messages
    UNION ALL
    SELECT 'forecast', 'type_id', * FROM forecast_messages
), parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM messages
), typed AS (
    SELECT *,
        json_type(body) = 'OBJECT'
        AND coalesce(json_type(body, '$.key'), 'NULL') IN ('NULL', 'OBJECT')
        AND coalesce(json_type(body, '$.key.asset_id'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(body, '$.key.' || second_id), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(body, '$.values'), 'NULL') IN ('NULL', 'ARRAY')
        AND list_has_all(['NULL', 'ARRAY'], json_type(body, '$.values[*]'))
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(body, '$.values[*][*]'))
        AS well_formed
    FROM parsed
)
SELECT feed, message_id, received_at, payload, well_formed IS TRUE AS well_formed,
    CASE WHEN well_formed THEN nullif(body ->> '$.key.asset_id', '') END AS asset_id,
    CASE WHEN well_formed THEN nullif(body ->> '$.key.entity_id', '') END AS entity_id,
    CASE WHEN well_formed THEN try_cast(body -> '$.values' AS DOUBLE[][]) END AS arrays
FROM typed
