-- The binding meter value per metering point and quarter-hour.
SELECT metering_point_id, delivery_start,
    first(kw ORDER BY issued_on DESC, line_no DESC) AS final_kw,
    max(issued_on) AS issued_on, count(DISTINCT file_name) AS files
FROM usable_meter_records
GROUP BY metering_point_id, delivery_start
