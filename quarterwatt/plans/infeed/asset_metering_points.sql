-- Each asset's metering point.
SELECT asset_id, first(metering_point_id ORDER BY file_name DESC, line_no DESC) AS metering_point_id
FROM asset_contracts
WHERE asset_id <> '' AND metering_point_id <> ''
GROUP BY asset_id
