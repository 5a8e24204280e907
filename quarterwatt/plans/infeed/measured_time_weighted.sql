-- Quarter-hour power, with each reading held until the next or for 15 minutes.
WITH instants AS (
    SELECT asset_id, epoch_ms(measured_at) AS since, avg(kw) AS kw FROM live_readings GROUP BY ALL
), holds AS (
    SELECT *, least(lead(since) OVER (PARTITION BY asset_id ORDER BY since), since + 900000) AS till
    FROM instants
), touched AS (
    SELECT *, unnest(range(since - since % 900000, till, 900000)) AS slot FROM holds
), pieces AS (
    SELECT *, least(till, slot + 900000) - greatest(since, slot) AS millis FROM touched
)
SELECT asset_id, epoch_ms(slot) AS delivery_start, sum(kw * millis) / sum(millis) AS weighted_kw,
    sum(millis) / 1000 AS covered_seconds
FROM pieces
GROUP BY asset_id, slot
