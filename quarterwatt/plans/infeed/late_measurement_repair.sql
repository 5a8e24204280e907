-- The measured quarter-hours with late readings, without and with them.
SELECT asset_id, delivery_start, count(*) FILTER (late) AS late_readings,
    CASE WHEN count(*) FILTER (NOT late) >= 3 THEN avg(kw) FILTER (NOT late) END AS streamed_kw,
    avg(kw) AS repaired_kw, if(streamed_kw IS NULL, 'inserted', 'updated') AS repair_kind
FROM readings_by_lateness
GROUP BY asset_id, delivery_start
HAVING count(*) >= 3 AND late_readings > 0
