-- The meter records with a proper file name, a quarter-hour and a finite value.
WITH parsed AS (
    SELECT file_name, line_no, kw,
        regexp_extract(file_name, '(?s)^final_production_(.+)_(\d{8})\.csv$', ['id', 'day'])
            AS name,
        try_strptime(delivery_start_utc, '%Y-%m-%d %H:%M:%S.%f UTC') AS delivery_start
    FROM final_production
    WHERE regexp_full_match(delivery_start_utc, '\d{4}-\d\d-\d\d \d\d:(00|15|30|45):00\.0{6} UTC')
)
SELECT DISTINCT file_name, line_no, name.id AS metering_point_id,
    try_strptime(name.day, '%Y%m%d')::DATE AS issued_on, delivery_start, kw
FROM parsed
WHERE issued_on IS NOT NULL AND delivery_start IS NOT NULL AND isfinite(kw)
