-- Every id that a live payload names, as an object or in a list of objects.
WITH bodies AS (
    SELECT CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM live_messages
), entries AS (
    SELECT unnest(CASE WHEN json_type(body) = 'ARRAY' THEN body -> '$[*]' ELSE [body] END) AS entry
    FROM bodies
), ids AS (
    SELECT CASE WHEN coalesce(entry ->> '$.key.asset_id', '') = ''
        THEN entry -> '$.key.entity_id' ELSE entry -> '$.key.asset_id' END AS id
    FROM entries
)
SELECT DISTINCT id ->> '$' AS asset_id
FROM ids
WHERE json_type(id) = 'VARCHAR' AND (id ->> '$') <> ''
