-- The newest usable flag per metering point and quarter-hour.
WITH parsed AS (
    SELECT file_name, line_no, is_redispatched,
        regexp_extract(file_name, '(?s)^redispatch_flag_(.+)_\d{8}_\d{4}\.csv$', 1) AS point,
        try_strptime(delivery_start, '%Y-%m-%dT%H:%M:%SZ') AS start
    FROM redispatch_flags
    WHERE regexp_full_match(delivery_start, '\d{4}-\d\d-\d\dT\d\d:(00|15|30|45):00Z')
)
SELECT point AS metering_point_id, start AS delivery_start,
    first(is_redispatched ORDER BY file_name DESC, line_no DESC) = 1 AS redispatched
FROM parsed
WHERE point <> '' AND start IS NOT NULL AND is_redispatched IN (0, 1)
GROUP BY point, start
